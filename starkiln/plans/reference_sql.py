"""Reference SQL for the warehouse loads, written for an embedded SQL engine.

Each constant states what one job must produce over the raw tables
(``car_sales``, ``water_table``, ``gold_dim_*``) so tests can compare the
Spark job's output with an independent computation. Strings compare in
binary order; sums of bigints are cast back to bigint.
"""

from __future__ import annotations

from starkiln.schema import DIM_BRANCH, DIM_DATE, DIM_DEALER, DIM_MODEL, DimensionSpec

# Model category: Model_ID up to its first hyphen-minus.
_CATEGORY = ("CASE WHEN strpos(Model_ID, '-') = 0 THEN Model_ID "
             "ELSE substr(Model_ID, 1, strpos(Model_ID, '-') - 1) END")

_SOURCE = {
    "branch": "SELECT Branch_ID, BranchName, Date_ID FROM car_sales",
    "dealer": "SELECT Dealer_ID, DealerName, Date_ID FROM car_sales",
    "model": f"SELECT Model_ID, {_CATEGORY} AS model_category, Date_ID FROM car_sales",
    "date": "SELECT Date_ID FROM car_sales",
}


def _scd1(spec: DimensionSpec) -> str:
    nk, sk = spec.natural_key, spec.surrogate_key
    stored = f"gold_dim_{spec.name}"
    attrs = list(spec.attributes)
    order = ", ".join([f"Date_ID DESC NULLS LAST"] + [f"{a} DESC NULLS LAST" for a in attrs])
    attr_cols = "".join(f", {a}" for a in attrs)
    incoming = (
        f"SELECT {nk}{attr_cols} FROM (SELECT {nk}{attr_cols}, row_number() OVER "
        f"(PARTITION BY {nk} ORDER BY {order}) AS rn FROM ({_SOURCE[spec.name]}) src "
        f"WHERE {nk} IS NOT NULL) r WHERE rn = 1"
    )
    updated_attrs = "".join(
        f", CASE WHEN i.{nk} IS NOT NULL THEN i.{a} ELSE d.{a} END AS {a}" for a in attrs)
    new_attrs = "".join(f", i.{a}" for a in attrs)
    return (
        f"SELECT d.{nk}{updated_attrs}, d.{sk} FROM {stored} d "
        f"LEFT JOIN ({incoming}) i ON d.{nk} = i.{nk} "
        f"UNION ALL "
        f"SELECT i.{nk}{new_attrs}, CAST((SELECT COALESCE(MAX({sk}), 0) FROM {stored}) "
        f"+ row_number() OVER (ORDER BY i.{nk}) AS BIGINT) AS {sk} "
        f"FROM ({incoming}) i WHERE i.{nk} NOT IN (SELECT {nk} FROM {stored} WHERE {nk} IS NOT NULL)"
    )


# Reference SQL: each dimension after a Type 1 load of all sales rows.
LOAD_DIM_BRANCH_SQL = _scd1(DIM_BRANCH)
LOAD_DIM_DEALER_SQL = _scd1(DIM_DEALER)
LOAD_DIM_MODEL_SQL = _scd1(DIM_MODEL)
LOAD_DIM_DATE_SQL = _scd1(DIM_DATE)

_RESOLVED = f"""
WITH dim_branch AS ({LOAD_DIM_BRANCH_SQL}), dim_dealer AS ({LOAD_DIM_DEALER_SQL}),
     dim_model AS ({LOAD_DIM_MODEL_SQL}), dim_date AS ({LOAD_DIM_DATE_SQL})
SELECT s.Revenue, s.Units_Sold, b.k AS dim_branch_key, d.k AS dim_dealer_key, t.k AS dim_date_key,
       m.k AS dim_model_key
FROM car_sales s
LEFT JOIN (SELECT Branch_ID, MIN(dim_branch_key) AS k FROM dim_branch GROUP BY 1) b ON s.Branch_ID = b.Branch_ID
LEFT JOIN (SELECT Dealer_ID, MIN(dim_dealer_key) AS k FROM dim_dealer GROUP BY 1) d ON s.Dealer_ID = d.Dealer_ID
LEFT JOIN (SELECT Date_ID, MIN(dim_date_key) AS k FROM dim_date GROUP BY 1) t ON s.Date_ID = t.Date_ID
LEFT JOIN (SELECT Model_ID, MIN(dim_model_key) AS k FROM dim_model GROUP BY 1) m ON s.Model_ID = m.Model_ID
"""

# Reference SQL: the fact after a first load with rows sharing four keys summed.
LOAD_FACT_SALES_SQL = f"""
SELECT CAST(SUM(Revenue) AS BIGINT) AS Revenue, CAST(SUM(Units_Sold) AS BIGINT) AS Units_Sold,
       CAST(SUM(Revenue) AS DOUBLE) / NULLIF(SUM(Units_Sold), 0) AS RevenuePerUnit,
       dim_branch_key, dim_dealer_key, dim_date_key, dim_model_key
FROM ({_RESOLVED}) r
GROUP BY dim_branch_key, dim_dealer_key, dim_date_key, dim_model_key
"""

# Reference SQL: the fact after a first load keeping one row per sales row.
LOAD_FACT_SALES_KEEP_SQL = f"""
SELECT Revenue, Units_Sold, CAST(Revenue AS DOUBLE) / NULLIF(Units_Sold, 0) AS RevenuePerUnit,
       dim_branch_key, dim_dealer_key, dim_date_key, dim_model_key
FROM ({_RESOLVED}) r
"""

# Reference SQL: source against fact totals per sale day.
FACT_TOTALS_RECONCILIATION_SQL = f"""
WITH fact AS ({LOAD_FACT_SALES_SQL}),
     dim_date AS (SELECT Date_ID, MIN(dim_date_key) AS dim_date_key FROM ({LOAD_DIM_DATE_SQL}) d
                  WHERE Date_ID IS NOT NULL GROUP BY Date_ID),
     src AS (SELECT Date_ID, CAST(SUM(Revenue) AS BIGINT) AS source_revenue,
                    CAST(SUM(Units_Sold) AS BIGINT) AS source_units FROM car_sales GROUP BY Date_ID),
     f AS (SELECT d.Date_ID, CAST(SUM(f.Revenue) AS BIGINT) AS fact_revenue,
                  CAST(SUM(f.Units_Sold) AS BIGINT) AS fact_units
           FROM fact f LEFT JOIN dim_date d ON f.dim_date_key = d.dim_date_key GROUP BY d.Date_ID)
SELECT src.Date_ID, source_revenue, fact_revenue, source_units, fact_units
FROM src LEFT JOIN f ON src.Date_ID IS NOT DISTINCT FROM f.Date_ID
"""

_SLICE = """(SELECT * FROM car_sales
  WHERE Date_ID <= (SELECT MAX(Date_ID) FROM car_sales)
    AND (Date_ID > (SELECT MAX(last_load) FROM water_table) OR (SELECT MAX(last_load) FROM water_table) IS NULL))"""

# Reference SQL: the bronze batch copied above the committed cursor.
INGEST_BRONZE_BATCH_SQL = f"SELECT Branch_ID, Dealer_ID, Model_ID, Revenue, Units_Sold, Date_ID, Day, Month, Year, BranchName, DealerName FROM {_SLICE} s"

# Reference SQL: two ingest runs over unchanged input.
INGEST_BRONZE_NOOP_RERUN_SQL = f"""
SELECT 1 AS run, COUNT(*) AS rows_copied, (SELECT MAX(Date_ID) FROM car_sales) AS last_load FROM {_SLICE} s
UNION ALL SELECT 2, 0, (SELECT MAX(Date_ID) FROM car_sales)
"""


def _new_ids(nk: str, stored: str) -> str:
    return (f"(SELECT COUNT(DISTINCT {nk}) FROM {_SLICE} s WHERE {nk} IS NOT NULL AND {nk} NOT IN "
            f"(SELECT {nk} FROM {stored} WHERE {nk} IS NOT NULL))")


_COUNTS = [
    ("bronze", f"(SELECT COUNT(*) FROM {_SLICE} s)"),
    ("silver", f"(SELECT COUNT(*) FROM {_SLICE} s)"),
    ("dim_branch", f"(SELECT COUNT(*) FROM gold_dim_branch) + {_new_ids('Branch_ID', 'gold_dim_branch')}"),
    ("dim_dealer", f"(SELECT COUNT(*) FROM gold_dim_dealer) + {_new_ids('Dealer_ID', 'gold_dim_dealer')}"),
    ("dim_model", f"(SELECT COUNT(*) FROM gold_dim_model) + {_new_ids('Model_ID', 'gold_dim_model')}"),
    ("dim_date", f"(SELECT COUNT(*) FROM gold_dim_date) + {_new_ids('Date_ID', 'gold_dim_date')}"),
    ("fact_sales", f"(SELECT COUNT(*) FROM (SELECT DISTINCT Branch_ID, Dealer_ID, Model_ID, Date_ID FROM {_SLICE} s))"),
]

# Reference SQL: table sizes after one refresh.
REFRESH_WAREHOUSE_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST({e} AS BIGINT) AS row_count" for t, e in _COUNTS)

# Reference SQL: table sizes after each of two refreshes over unchanged input.
REFRESH_WAREHOUSE_RERUN_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST({e} AS BIGINT) AS rows_after_first, CAST({e} AS BIGINT) AS rows_after_second"
    for t, e in _COUNTS)
