"""Checks of the stored gold dimensions against each other and the sales rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starkiln.operators.members import key_lookup, latest_members
from starkiln.operators.facts import resolve_star_keys
from starkiln.schema import DIM_DEALER, FACT_SALES, DimensionSpec


def _per_dimension(dims: dict[str, DataFrame], build) -> DataFrame:
    parts = [build(name, spec_df[0], spec_df[1]) for name, spec_df in dims.items()]
    return reduce(lambda a, b: a.unionByName(b), parts)


def _specs(dims: dict[str, DataFrame]) -> dict[str, tuple[DimensionSpec, DataFrame]]:
    by_name = {d.name: d for d in FACT_SALES.dimensions}
    return {name: (by_name[name], df) for name, df in dims.items()}


# Reference SQL: first free key of each stored dimension.
NEXT_SURROGATE_KEYS_SQL = """
SELECT 'branch' AS dimension, COALESCE(MAX(dim_branch_key), 0) + 1 AS next_key FROM gold_dim_branch
UNION ALL SELECT 'dealer', COALESCE(MAX(dim_dealer_key), 0) + 1 FROM gold_dim_dealer
UNION ALL SELECT 'model', COALESCE(MAX(dim_model_key), 0) + 1 FROM gold_dim_model
UNION ALL SELECT 'date', COALESCE(MAX(dim_date_key), 0) + 1 FROM gold_dim_date
"""


def next_surrogate_keys(dims: dict[str, DataFrame]) -> DataFrame:
    """Per dimension, the greatest stored key plus one (1 for an empty table)."""
    return _per_dimension(_specs(dims), lambda name, spec, df: df.agg(
        (F.coalesce(F.max(spec.surrogate_key), F.lit(0)) + 1).cast("bigint").alias("next_key")
    ).select(F.lit(name).alias("dimension"), "next_key"))


# Reference SQL: integrity of the stored dimensions.
DIMENSION_KEY_AUDIT_SQL = " UNION ALL ".join(
    f"""SELECT '{n}' AS dimension, (SELECT COUNT(*) FROM gold_dim_{n}) AS row_count,
       (SELECT COUNT(*) FROM gold_dim_{n} WHERE {k} IS NULL) AS null_ids,
       (SELECT COUNT(*) FROM (SELECT {k} FROM gold_dim_{n} WHERE {k} IS NOT NULL GROUP BY {k} HAVING COUNT(*) > 1)) AS repeated_ids,
       (SELECT COUNT(*) FROM (SELECT {s} FROM gold_dim_{n} GROUP BY {s} HAVING COUNT(*) > 1)) AS repeated_keys"""
    for n, k, s in [("branch", "Branch_ID", "dim_branch_key"), ("dealer", "Dealer_ID", "dim_dealer_key"),
                    ("model", "Model_ID", "dim_model_key"), ("date", "Date_ID", "dim_date_key")]
)


def dimension_key_audit(dims: dict[str, DataFrame]) -> DataFrame:
    """Per dimension: stored rows, null natural IDs, IDs stored twice, keys used twice."""
    def audit(name, spec, df):
        ids = (df.where(F.col(spec.natural_key).isNotNull()).groupBy(spec.natural_key)
               .count().where(F.col("count") > 1).agg(F.count(F.lit(1)).alias("repeated_ids")))
        keys = (df.groupBy(spec.surrogate_key).count().where(F.col("count") > 1)
                .agg(F.count(F.lit(1)).alias("repeated_keys")))
        base = df.agg(F.count(F.lit(1)).alias("row_count"),
                      F.count_if(F.col(spec.natural_key).isNull()).alias("null_ids"))
        return base.join(ids).join(keys).select(
            F.lit(name).alias("dimension"), "row_count", F.col("null_ids").cast("bigint").alias("null_ids"),
            "repeated_ids", "repeated_keys")
    return _per_dimension(_specs(dims), audit)


# Reference SQL: sales IDs missing from the stored dimensions.
ORPHAN_MEMBERS_REPORT_SQL = " UNION ALL ".join(
    f"""SELECT '{n}' AS dimension, COUNT(DISTINCT s.{k}) AS missing_ids, COUNT(s.{k}) AS affected_rows
FROM car_sales s WHERE s.{k} IS NOT NULL AND s.{k} NOT IN (SELECT {k} FROM gold_dim_{n} WHERE {k} IS NOT NULL)"""
    for n, k in [("branch", "Branch_ID"), ("dealer", "Dealer_ID"), ("model", "Model_ID"), ("date", "Date_ID")]
)


def orphan_members_report(sales: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Per dimension: distinct sales IDs missing from the stored dimension, and their rows.

    The four ID columns are unpivoted into (dimension, id) pairs in one scan
    and reduced per ID before the anti join, so hot IDs cost one row each.
    """
    specs = _specs(dims)
    pairs = sales.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("dimension"), F.col(spec.natural_key).alias("id"))
        for name, (spec, _) in specs.items()
    ]))).where(F.col("id").isNotNull())
    per_id = pairs.groupBy("dimension", "id").agg(F.count(F.lit(1)).alias("n"))
    stored = reduce(lambda a, b: a.unionByName(b), [
        df.select(F.lit(name).alias("dimension"), F.col(spec.natural_key).alias("id"))
        .where(F.col("id").isNotNull())
        for name, (spec, df) in specs.items()
    ])
    missing = per_id.join(stored, ["dimension", "id"], "left_anti").groupBy("dimension").agg(
        F.count(F.lit(1)).alias("missing_ids"), F.sum("n").cast("bigint").alias("affected_rows"))
    names = sales.sparkSession.createDataFrame([(n,) for n in specs], "dimension string")
    return names.join(missing, "dimension", "left").select(
        "dimension", F.coalesce("missing_ids", F.lit(0)).cast("bigint").alias("missing_ids"),
        F.coalesce("affected_rows", F.lit(0)).cast("bigint").alias("affected_rows"))


# Reference SQL: incoming dealers split into known (with key) and new.
DEALER_NEW_VS_EXISTING_SQL = """
SELECT s.Dealer_ID, d.k AS dim_dealer_key, d.k IS NULL AS is_new
FROM (SELECT DISTINCT Dealer_ID FROM car_sales WHERE Dealer_ID IS NOT NULL) s
LEFT JOIN (SELECT Dealer_ID, MIN(dim_dealer_key) AS k FROM gold_dim_dealer GROUP BY Dealer_ID) d
  ON s.Dealer_ID = d.Dealer_ID
"""


def dealer_new_vs_existing(sales: DataFrame, stored: DataFrame, spec: DimensionSpec = DIM_DEALER) -> DataFrame:
    """Distinct incoming IDs with their smallest stored key, and whether they are new."""
    ids = sales.where(F.col(spec.natural_key).isNotNull()).select(spec.natural_key).distinct()
    return ids.join(key_lookup(stored, spec), spec.natural_key, "left").withColumn(
        "is_new", F.col(spec.surrogate_key).isNull())


# Reference SQL: each sale with the stored dimension keys.
RESOLVE_STAR_KEYS_SQL = """
SELECT s.Revenue, s.Units_Sold, CAST(s.Revenue AS DOUBLE) / NULLIF(s.Units_Sold, 0) AS RevenuePerUnit,
       b.k AS dim_branch_key, d.k AS dim_dealer_key, t.k AS dim_date_key, m.k AS dim_model_key
FROM car_sales s
LEFT JOIN (SELECT Branch_ID, MIN(dim_branch_key) AS k FROM gold_dim_branch GROUP BY 1) b ON s.Branch_ID = b.Branch_ID
LEFT JOIN (SELECT Dealer_ID, MIN(dim_dealer_key) AS k FROM gold_dim_dealer GROUP BY 1) d ON s.Dealer_ID = d.Dealer_ID
LEFT JOIN (SELECT Date_ID, MIN(dim_date_key) AS k FROM gold_dim_date GROUP BY 1) t ON s.Date_ID = t.Date_ID
LEFT JOIN (SELECT Model_ID, MIN(dim_model_key) AS k FROM gold_dim_model GROUP BY 1) m ON s.Model_ID = m.Model_ID
"""


def resolve_with_stored_keys(sales: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Every sale with the smallest stored key per natural ID (null when unknown)."""
    return resolve_star_keys(sales, dims, FACT_SALES)


# Reference SQL: Type 1 changes the next dealer load would apply.
DIM_CHANGE_PREVIEW_SQL = """
WITH incoming AS (
  SELECT Dealer_ID, DealerName AS new_name FROM (
    SELECT Dealer_ID, DealerName,
           row_number() OVER (PARTITION BY Dealer_ID ORDER BY Date_ID DESC NULLS LAST,
                              DealerName DESC NULLS LAST) AS rn
    FROM car_sales WHERE Dealer_ID IS NOT NULL) r
  WHERE rn = 1)
SELECT d.Dealer_ID, d.dim_dealer_key, d.DealerName AS old_name, i.new_name
FROM gold_dim_dealer d JOIN incoming i ON d.Dealer_ID = i.Dealer_ID
WHERE d.DealerName IS DISTINCT FROM i.new_name
"""


def dim_change_preview(sales: DataFrame, stored: DataFrame, spec: DimensionSpec = DIM_DEALER) -> DataFrame:
    """Stored members whose attribute differs from the latest incoming one (null-aware)."""
    attr = spec.attributes[0]
    latest = latest_members(sales, spec).select(spec.natural_key, F.col(attr).alias("new_name"))
    return (
        stored.where(F.col(spec.natural_key).isNotNull())
        .join(latest, spec.natural_key, "inner")
        .where(~F.col(attr).eqNullSafe(F.col("new_name")))
        .select(spec.natural_key, spec.surrogate_key, F.col(attr).alias("old_name"), "new_name")
    )

