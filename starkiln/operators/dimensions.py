"""Type 1 dimension load.

Stored members keep their keys and take the latest incoming attributes;
new members get fresh dense keys above the stored maximum; stored members
absent from the input stay as they are. Null natural keys never become
members. Reloading the same input changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starkiln.session import checkpoint_root

from starkiln.operators.keys import DEFAULT_ROWS_PER_PARTITION, assign_dense_keys, next_key
from starkiln.operators.members import latest_members
from starkiln.schema import DimensionSpec


def scd1_dimension(incoming: DataFrame, stored: DataFrame, spec: DimensionSpec,
                   rows_per_partition: int = DEFAULT_ROWS_PER_PARTITION) -> DataFrame:
    """The whole dimension after a Type 1 load of ``incoming`` sales rows into ``stored``."""
    nk, sk = spec.natural_key, spec.surrogate_key
    checkpoint_root(incoming.sparkSession)
    # One row per member; materialised once because both the update join and
    # the new-member numbering read it.
    members = latest_members(incoming, spec).checkpoint(eager=True)
    stored = stored.select(*spec.columns)

    incoming_attrs = members.select(
        nk, *[F.col(a).alias(f"_in_{a}") for a in spec.attributes]
    ).withColumn("_in", F.lit(True))
    updated = stored.join(incoming_attrs, nk, "left").select(
        nk,
        *[F.when(F.col("_in"), F.col(f"_in_{a}")).otherwise(F.col(a)).alias(a) for a in spec.attributes],
        sk,
    )

    new_members = members.join(
        stored.where(F.col(nk).isNotNull()).select(nk), nk, "left_anti"
    )
    start = next_key(stored, sk)
    # The members are checkpointed above, so the new ones are cheap to recompute.
    added = assign_dense_keys(new_members, nk, sk, start, rows_per_partition, materialize=False)
    return updated.unionByName(added.select(*spec.columns))
