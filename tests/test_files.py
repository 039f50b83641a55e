"""File sources and sinks: delimited files, text lines, SQL on files, JDBC slices."""

import os

from hypothesis import given
from hypothesis import strategies as st

from starkiln.sources import jdbc

# A made-up delimited sales file with a reordered header and quoted fields.
CSV_TEXT = "\n".join([
    "Date_ID,Branch_ID,BranchName,Dealer_ID,DealerName,Model_ID,Units_Sold,Revenue,Day,Month,Year",
    'DT1,BR1,North,D1,"say \\"hi\\"",V-M1,3,300,1,1,2017',
    'DT2,BR1,North,D2,"Beta, Ltd",,2,500,2,1,2017',
]) + "\n"


def _write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w") as f:
        f.write(text)
    return path


@given(st.lists(st.text(alphabet="DT0123456789", min_size=1, max_size=5), max_size=12),
       st.one_of(st.none(), st.text(alphabet="DT0123456789", max_size=4)))
def test_slice_predicates_are_disjoint_and_covering(bounds, low):
    high = "DT9999"
    values = sorted(set(bounds + [high, low or "D"]))
    preds = jdbc.slice_predicates('"Date_ID"', low, high, bounds)

    def holds(pred, v):
        ok = True
        for part in pred.split(" AND "):
            op = ">" if " > " in part else "<="
            lit = part.split(f" {op} ")[1].strip("'")
            ok &= (v > lit) if op == ">" else (v <= lit)
        return ok

    for v in values:
        inside = (low is None or v > low) and v <= high
        assert sum(holds(p, v) for p in preds) == (1 if inside else 0)


def test_balanced_boundaries_split_counts():
    counts = [(f"DT{i:02d}", 10) for i in range(20)]
    cuts = jdbc.balanced_boundaries(counts, 4)
    assert len(cuts) == 3 and cuts == sorted(cuts)
