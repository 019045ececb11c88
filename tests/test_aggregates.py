"""The min-by-order aggregate against a brute-force answer on generated rows."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from citepulse.functions.aggregates import values_of_min

# Made-up rows: a unique order, a key from a small set (so groups repeat, one
# key is hot and some keys are null), a count and a text that may be null.
ROWS = st.lists(
    st.tuples(
        st.sampled_from([None, 1, 2, 3, 7, 7, 7, 7]),
        st.one_of(st.none(), st.integers(-5, 5)),
        st.one_of(st.none(), st.sampled_from(["", "a", "é", "null"])),
    ),
    max_size=40,
)


def _expected(rows, value_index):
    best = {}
    for order, (key, *values) in enumerate(rows):
        if key not in best or order < best[key][0]:
            best[key] = (order, values[value_index])
    return {(k, o, v) for k, (o, v) in best.items()}


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(ROWS)
def test_values_of_min_matches_brute_force(spark, rows):
    data = [(i * 3 % 101, k, n, t) for i, (k, n, t) in enumerate(rows)]
    df = spark.createDataFrame(data, "ord long, key long, n long, t string").repartition(3)
    by_order = [(k, n, t) for _, k, n, t in sorted(data)]
    orders = sorted(o for o, *_ in data)
    for value, index in (("n", 0), ("t", 1)):
        got = {(r.key, r.ord, r[value]) for r in values_of_min(df, ["key"], "ord", [value]).collect()}
        expected = {(k, orders[o], v) for k, o, v in _expected(by_order, index)}
        assert got == expected
