"""Property tests: the first-row-per-key operator against a brute-force version on random rows."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from starloom.operators import consolidate_by_key

KEYS = st.one_of(st.none(), st.integers(min_value=1, max_value=4))
VALUES = st.one_of(st.none(), st.integers(min_value=-3, max_value=3))
ROWS = st.lists(st.tuples(KEYS, VALUES, VALUES), max_size=25)


def _brute_force(sources):
    """Per key (None is one key), the row of the earliest source, then smallest values, nulls first."""
    def order(v):
        return (0, 0) if v is None else (1, v)
    best = {}
    for rank, rows in enumerate(sources):
        for k, a, b in rows:
            cand = (rank, order(a), order(b), (k, a, b))
            if k not in best or cand[:3] < best[k][:3]:
                best[k] = cand
    return sorted((c[3] for c in best.values()), key=lambda r: (order(r[0]), order(r[1]), order(r[2])))


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(primary=ROWS, legacy=ROWS, parts=st.integers(min_value=1, max_value=5))
def test_first_row_per_key_matches_brute_force(spark, primary, legacy, parts):
    schema = "k int, a int, b int"
    frames = [spark.createDataFrame(primary, schema).repartition(parts),
              spark.createDataFrame(legacy, schema).repartition(parts)]
    got = [tuple(r) for r in consolidate_by_key(frames, ["k"], tiebreak=["a", "b"]).collect()]

    def order(v):
        return (0, 0) if v is None else (1, v)
    got = sorted(got, key=lambda r: (order(r[0]), order(r[1]), order(r[2])))
    assert got == _brute_force([primary, legacy])
