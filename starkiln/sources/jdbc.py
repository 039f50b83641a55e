"""Relational sources and sinks over JDBC.

The reads push work into the database: the slice bounds go into the source
query, a scalar (such as the high-water mark) is computed there and only one
value comes back, and a slice is read in parallel through disjoint,
covering predicates on the cursor column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _quote(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def read_table(spark: SparkSession, url: str, table: str | None = None, query: str | None = None,
               properties: dict[str, str] | None = None,
               predicates: list[str] | None = None) -> DataFrame:
    """A table by name, the result of ``query`` run in the database, or a table read
    in parallel with one partition per predicate."""
    props = dict(properties or {})
    if predicates:
        if not table:
            raise ValueError("predicates need a table name")
        return spark.read.jdbc(url, table, predicates=predicates, properties=props)
    reader = spark.read.format("jdbc").option("url", url).options(**props)
    if query is not None:
        return reader.option("query", query).load()
    if table is None:
        raise ValueError("give a table or a query")
    return reader.option("dbtable", table).load()


def append(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None) -> None:
    """Insert the rows of ``df`` into ``table``; nothing is deduplicated."""
    df.write.jdbc(url, table, mode="append", properties=dict(properties or {}))


def scalar(spark: SparkSession, url: str, query: str, properties: dict[str, str] | None = None):
    """Run a one-value query in the database and return that value."""
    row = read_table(spark, url, query=query, properties=properties).first()
    return None if row is None else row[0]


def slice_predicates(cursor_expr: str, low: str | None, high: str,
                     boundaries: list[str] | None = None) -> list[str]:
    """Disjoint predicates whose union is ``low < cursor <= high``.

    ``boundaries`` split the range into contiguous pieces; each row of the
    slice satisfies exactly one predicate, so none is read twice or missed.
    """
    cuts = sorted({b for b in (boundaries or []) if (low is None or b > low) and b < high})
    edges = [low, *cuts, high]
    preds = []
    for lo, hi in zip(edges[:-1], edges[1:]):
        parts = [f"{cursor_expr} <= {_quote(hi)}"]
        if lo is not None:
            parts.insert(0, f"{cursor_expr} > {_quote(lo)}")
        preds.append(" AND ".join(parts))
    return preds


def balanced_boundaries(value_counts: list[tuple[str, int]], partitions: int) -> list[str]:
    """Cut points giving about equal row counts per piece, from per-value counts."""
    if partitions <= 1 or not value_counts:
        return []
    ordered = sorted(value_counts)
    total = sum(c for _, c in ordered)
    step = total / partitions
    cuts, running, target = [], 0, step
    for value, count in ordered[:-1]:
        running += count
        if running >= target:
            cuts.append(value)
            target += step
    return cuts


def extract_slice(spark: SparkSession, url: str, table: str, cursor_expr: str,
                  low: str | None, high: str, partitions: int = 1,
                  properties: dict[str, str] | None = None) -> DataFrame:
    """Read ``low < cursor <= high`` from ``table`` in ``partitions`` parallel reads.

    Per-value row counts of the slice are aggregated in the database (one
    small result: the cursor is a day identifier, so its distinct values are
    bounded by the calendar) and turned into balanced contiguous ranges.
    """
    boundaries = None
    if partitions > 1:
        where = " AND ".join(slice_predicates(cursor_expr, low, high))
        counts = read_table(
            spark, url, properties=properties,
            query=f"SELECT {cursor_expr} AS v, COUNT(*) AS n FROM {table} WHERE {where} GROUP BY {cursor_expr}",
        ).collect()
        boundaries = balanced_boundaries([(r[0], int(r[1])) for r in counts], partitions)
    preds = slice_predicates(cursor_expr, low, high, boundaries)
    return read_table(spark, url, table=table, properties=properties, predicates=preds)
