"""Dimension members drawn from the sales rows, and their stored keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starkiln.schema import DimensionSpec


def latest_members(df: DataFrame, spec: DimensionSpec) -> DataFrame:
    """One row per non-null natural key, attributes taken from its latest row.

    Latest means the greatest ``spec.order_by`` (null lowest), ties going to
    the greatest attribute values (null lowest). A greatest text is found by
    sorting all rows, a greatest number is not. So each member's spellings are
    first reduced to their last day as a number, and only these few rows are
    compared as text. Day identifiers of another form keep a row each.
    """
    rows = df.where(F.col(spec.natural_key).isNotNull())
    if not spec.attributes:
        return rows.select(spec.natural_key).distinct()
    order = F.col(spec.order_by)
    number = F.when(order.rlike(r"\ADT[0-9]{8}\z"), F.substring(order, 3, 8).cast("int"))
    spelled = rows.groupBy(spec.natural_key, *spec.attributes, F.when(number.isNull(), order).alias("_other")).agg(F.max(number).alias("_day"))
    last = F.coalesce("_other", F.concat(F.lit("DT"), F.lpad(F.col("_day").cast("string"), 8, "0")))
    latest = F.max(F.struct(last.alias("_last"), *[F.col(a) for a in spec.attributes]))
    return spelled.groupBy(spec.natural_key).agg(latest.alias("_latest")).select(
        spec.natural_key, *[F.col(f"_latest.{a}").alias(a) for a in spec.attributes]
    )


def key_lookup(dim: DataFrame, spec: DimensionSpec) -> DataFrame:
    """One row per stored natural key with its smallest surrogate key."""
    return (
        dim.where(F.col(spec.natural_key).isNotNull())
        .groupBy(spec.natural_key)
        .agg(F.min(spec.surrogate_key).alias(spec.surrogate_key))
    )
