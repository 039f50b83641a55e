"""Core operators against plain-Python versions of their rules, on generated rows."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from starkiln.operators.members import latest_members
from starkiln.schema import DimensionSpec

KEY = st.sampled_from([None, 1, 2, 3])
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _python_upsert(target, source):
    """Matched target rows take the source row; unmatched source rows are added (None equals None)."""
    by_key = {(a, b): (a, b, v) for a, b, v in source}
    out = [by_key.get((a, b), (a, b, v)) for a, b, v in target]
    stored = {(a, b) for a, b, _ in target}
    out += [row for key, row in by_key.items() if key not in stored]
    return sorted(out, key=repr)


SPEC = DimensionSpec("thing", "dim_thing", "id", ("name",), "thing_key")


def _python_latest(rows):
    """Per non-null id: the name of the row with the greatest day, ties to the greatest name; None lowest."""
    def rank(value):
        return (value is not None, value or "")
    best = {}
    for ident, name, day in rows:
        if ident is None:
            continue
        key = (rank(day), rank(name))
        if ident not in best or key > best[ident][0]:
            best[ident] = (key, name)
    return sorted(((i, n) for i, (_, n) in best.items()), key=repr)


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from([None, "A", "B", "b"]), st.sampled_from([None, "n", "N", "n "]),
                          st.sampled_from([None, "DT1", "DT2", "DT10"])), max_size=15))
def test_latest_members_equals_python(spark, rows):
    df = spark.createDataFrame(rows, "id string, name string, Date_ID string")
    got = sorted((tuple(r) for r in latest_members(df, SPEC).collect()), key=repr)
    assert got == _python_latest(rows)
