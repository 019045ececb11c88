"""Keep, per group, the values of the row with the smallest ordering column."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Types whose aggregate buffers have a fixed width, so Spark can hash-aggregate them.
FIXED_WIDTH_TYPES = (
    T.BooleanType, T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType,
    T.DateType, T.TimestampType, T.TimestampNTZType,
)


def fixed_width(df: DataFrame, columns: list[str]) -> bool:
    types = {f.name: f.dataType for f in df.schema.fields}
    return all(isinstance(types[c], FIXED_WIDTH_TYPES) for c in columns)


def values_of_min(df: DataFrame, keys: list[str], order: str, values: list[str],
                  extra: dict[str, Column] | None = None) -> DataFrame:
    """Per ``keys``: ``order`` at its minimum and the ``values`` of that row.

    ``order`` must be unique within a group.  When every value has a fixed
    width, each is taken with ``min_by(value, order)``, so all come from the
    same row and Spark plans a hash aggregate.  Otherwise the minimum of a
    struct led by ``order`` is taken, which Spark plans as a sort-based
    aggregate.  Both combine map-side, so a hot key is reduced in each task
    before the shuffle.  ``extra`` names further aggregates to add.
    """
    extra = extra or {}
    more = [agg.alias(name) for name, agg in extra.items()]
    grouped = df.groupBy(*keys)
    if fixed_width(df, values):
        out = grouped.agg(F.min(order).alias(order), *[F.min_by(c, order).alias(c) for c in values], *more)
        return out.select(*keys, order, *values, *extra)
    out = grouped.agg(F.min(F.struct(order, *values)).alias("_first"), *more)
    return out.select(*keys, "_first.*", *extra)
