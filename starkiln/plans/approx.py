"""Approximate aggregates for very large data, with stated error bounds.

Distinct counts use HyperLogLog++ sketches and quantiles Greenwald-Khanna
sketches; both merge map-side, so groups of any size cost a fixed amount of
memory per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starkiln.functions.columns import model_category
from starkiln.session import checkpoint_root

# Relative standard deviation of the distinct-count sketch: 1%, so an
# estimate off by 5% is a five-sigma event.
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: rank error at most n / 10000.
QUANTILE_ACCURACY = 10_000


def approx_distinct_dealers(sales: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct dealers per branch and year."""
    return (
        sales.where(F.col("Branch_ID").isNotNull() & F.col("Year").isNotNull())
        .groupBy("Branch_ID", "Year")
        .agg(F.approx_count_distinct("Dealer_ID", rsd).cast("bigint").alias("dealers_approx"))
    )


def approx_revenue_quantiles(sales: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Estimated median and 90th percentile of line revenue per model category and year."""
    q = F.percentile_approx("Revenue", [0.5, 0.9], accuracy)
    return (
        sales.withColumn("model_category", model_category("Model_ID"))
        .where(F.col("model_category").isNotNull() & F.col("Year").isNotNull() & F.col("Revenue").isNotNull())
        .groupBy("model_category", "Year")
        .agg(q.alias("_q"))
        .select("model_category", "Year", F.col("_q")[0].cast("bigint").alias("revenue_p50"),
                F.col("_q")[1].cast("bigint").alias("revenue_p90"))
    )


def heavy_models(sales: DataFrame, share: float = 0.01) -> DataFrame:
    """Models carrying at least ``share`` of all units sold.

    Per-model sums are partial-aggregated map-side, so each task sends one
    row per model it saw. That small result is checkpointed and gives both
    the models and the grand total, so the sales are scanned once. The
    reported units are exact, within any error bound.
    """
    checkpoint_root(sales.sparkSession)
    per_model = sales.groupBy("Model_ID").agg(F.sum("Units_Sold").cast("bigint").alias("units_approx")).checkpoint()
    total = per_model.select(F.sum("units_approx")).scalar()
    return per_model.where(F.col("Model_ID").isNotNull() & (F.col("units_approx") >= F.lit(share) * total))
