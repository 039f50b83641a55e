"""Surrogate keys: the first free key and dense, repeatable numbering.

New members get ``start + rank`` with rank 1, 2, ... in ascending binary
order of the natural key. A global ``row_number`` would pull every row into
one task; instead the members are range-partitioned by key, sorted within
each partition and checkpointed to the shared checkpoint folder, and the rank
is the row's position in its partition plus the sizes of the partitions
before it. Checkpointing fixes partition contents and order, so a task re-run
after an executor loss numbers the same rows the same way.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starkiln.session import checkpoint_root

DEFAULT_ROWS_PER_PARTITION = 2_000_000
_ROW_BITS = 33  # monotonically_increasing_id keeps the row number in the low 33 bits


def next_key(dim: DataFrame, surrogate_key: str) -> int:
    """First free key: the greatest stored key plus one, or 1 for an empty table."""
    top = dim.agg(F.max(surrogate_key)).first()[0]
    return 1 if top is None else int(top) + 1


def assign_dense_keys(members: DataFrame, natural_key: str, surrogate_key: str, start: int,
                      rows_per_partition: int = DEFAULT_ROWS_PER_PARTITION,
                      materialize: bool = True) -> DataFrame:
    """Add ``surrogate_key = start + rank - 1`` by ascending ``natural_key``.

    ``members`` must hold each natural key once. With ``materialize`` the
    members are checkpointed first, so counting and numbering do not
    recompute their plan; pass ``False`` when that plan is already cheap.
    Range partitions of about ``rows_per_partition`` members are numbered
    side by side with running offsets.
    """
    checkpoint_root(members.sparkSession)
    base = members.checkpoint(eager=True) if materialize else members
    total = base.count()
    if total == 0:
        return base.withColumn(surrogate_key, F.lit(None).cast(T.LongType()))
    parts = math.ceil(total / rows_per_partition)
    if parts == 1:
        # One sorted task has no offset to add, and numbers the rows the same way when it runs again.
        row = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
        return base.repartition(1).sortWithinPartitions(F.col(natural_key).asc()).withColumn(surrogate_key, F.lit(start).cast("long") + row)
    ordered = (base.repartitionByRange(parts, F.col(natural_key).asc())
               .sortWithinPartitions(F.col(natural_key).asc()).checkpoint(eager=True))
    ids = ordered.withColumn("_mid", F.monotonically_increasing_id())
    pid = F.shiftright(F.col("_mid"), _ROW_BITS)
    sizes = dict(
        (r[0], r[1])
        for r in ids.groupBy(pid.alias("p")).agg(F.count(F.lit(1))).collect()
    )
    offsets, running = [], 0
    for p in range(max(sizes) + 1):
        offsets.append(running)
        running += sizes.get(p, 0)
    offset = F.element_at(F.array(*[F.lit(o).cast("long") for o in offsets]), (pid + 1).cast("int"))
    row = F.col("_mid") - F.shiftleft(pid, _ROW_BITS)
    return ids.withColumn(surrogate_key, (F.lit(start).cast("long") + offset + row)).drop("_mid")
