"""The sales record and the star built from it.

A :class:`DimensionSpec` names a dimension's natural key, attributes and
surrogate key; a :class:`FactSpec` names the fact's measures and the
dimensions whose keys it carries. ``CAR_SALES_STAR`` is the car-sales star.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# The eleven columns of the operational sales record, in stored order.
SALES_COLUMNS = (
    "Branch_ID", "Dealer_ID", "Model_ID", "Revenue", "Units_Sold",
    "Date_ID", "Day", "Month", "Year", "BranchName", "DealerName",
)

# Target types of the numeric sales columns; every other column is text.
NUMERIC_COLUMNS = {
    "Revenue": T.LongType(),
    "Units_Sold": T.LongType(),
    "Day": T.IntegerType(),
    "Month": T.IntegerType(),
    "Year": T.IntegerType(),
}

SALES_SCHEMA = T.StructType([
    T.StructField(name, NUMERIC_COLUMNS.get(name, T.StringType()), True)
    for name in SALES_COLUMNS
])

# The same record as it arrives in a delimited file: all text.
SALES_TEXT_SCHEMA = T.StructType([T.StructField(n, T.StringType(), True) for n in SALES_COLUMNS])

SILVER_COLUMNS = SALES_COLUMNS + ("model_category", "RevenuePerUnit")

CURSOR_COLUMN = "Date_ID"


@dataclass(frozen=True)
class DimensionSpec:
    """One Type 1 dimension: natural key, attributes, surrogate key.

    ``order_by`` picks the latest incoming row of a member when its
    attributes differ between rows.
    """

    name: str
    table: str
    natural_key: str
    attributes: tuple[str, ...]
    surrogate_key: str
    order_by: str = CURSOR_COLUMN

    @property
    def columns(self) -> tuple[str, ...]:
        return (self.natural_key, *self.attributes, self.surrogate_key)


@dataclass(frozen=True)
class FactSpec:
    """A fact: additive measures, a derived ratio, and dimension keys in stored order."""

    table: str
    measures: tuple[str, ...]
    ratio: tuple[str, str, str]  # (name, numerator, denominator)
    dimensions: tuple[DimensionSpec, ...]
    key_order: tuple[str, ...]
    # Key whose values never repeat across incremental batches (the cursor's
    # dimension); incremental loads partition the fact by runs of
    # ``partition_width`` consecutive values of it.
    partition_key: str | None = None
    partition_width: int = 16

    @property
    def partition_column(self) -> str:
        return f"{self.partition_key}_bucket"

    @property
    def keys(self) -> tuple[str, ...]:
        return self.key_order

    @property
    def columns(self) -> tuple[str, ...]:
        return (*self.measures, self.ratio[0], *self.key_order)

    @property
    def natural_keys(self) -> tuple[str, ...]:
        return tuple(d.natural_key for d in self.dimensions)


DIM_BRANCH = DimensionSpec("branch", "dim_branch", "Branch_ID", ("BranchName",), "dim_branch_key")
DIM_DEALER = DimensionSpec("dealer", "dim_dealer", "Dealer_ID", ("DealerName",), "dim_dealer_key")
DIM_MODEL = DimensionSpec("model", "dim_model", "Model_ID", ("model_category",), "dim_model_key")
DIM_DATE = DimensionSpec("date", "dim_date", "Date_ID", (), "dim_date_key")

FACT_SALES = FactSpec(
    table="fact_sales",
    measures=("Revenue", "Units_Sold"),
    ratio=("RevenuePerUnit", "Revenue", "Units_Sold"),
    dimensions=(DIM_BRANCH, DIM_DEALER, DIM_MODEL, DIM_DATE),
    key_order=("dim_branch_key", "dim_dealer_key", "dim_date_key", "dim_model_key"),
    partition_key="dim_date_key",
)

CAR_SALES_STAR = FACT_SALES
DIMENSIONS = {d.name: d for d in FACT_SALES.dimensions}
