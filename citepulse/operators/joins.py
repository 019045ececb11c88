"""A left join that no single key can hold up.

Rows without a key match nothing, and one key can belong to a large share of all
rows.  A plain join sends each of these groups to one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

KEYLESS_PLACES = 4096
PLACE = "_place"


def left_join_spread(rows: DataFrame, answers: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` with the answer to their ``keys``, of which ``answers`` holds each once.

    Rows that lack a key are dealt over ``KEYLESS_PLACES`` places by their own
    content.  All others have place 0, as have the answers.  As the place is a
    key of the join, answers that come grouped by the other keys are shuffled
    once more, after the aggregate.  That lets adaptive execution cut a hot
    key's rows into several tasks, each of which gets the one answer again.
    Answers small enough to broadcast are, and nothing is shuffled.
    """
    keyless = reduce(lambda a, b: a | b, (F.col(key).isNull() for key in keys))
    own = [field.name for field in rows.schema.fields if isinstance(field.dataType, T.AtomicType)]
    place = F.when(keyless, 1 + F.pmod(F.xxhash64(*own), F.lit(KEYLESS_PLACES))).otherwise(0)
    # Always 0, but not a constant, which would drop out of the join's keys.
    answered = answers.withColumn(PLACE, F.pmod(F.xxhash64(*keys), F.lit(1)))
    return rows.withColumn(PLACE, place).join(answered, [*keys, PLACE], "left").drop(PLACE)
