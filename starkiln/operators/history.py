"""Type 2 dimension history: every name a member has had, with the days it was valid."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starkiln.operators.keys import assign_dense_keys, next_key


def name_versions(named_days: DataFrame, member: str, name: str) -> DataFrame:
    """Runs of successive days with the same name, per member.

    ``named_days`` has ``member``, ``day`` and ``name``; of several names on a
    day the greatest counts. A day without a name takes the member's last
    earlier one, else its first later one. Returns ``member``, ``name``,
    ``valid_from``, ``valid_to`` (exclusive; null for the last) and
    ``is_current``. The windows run on one row per member and day.
    """
    days = named_days.where(F.col(member).isNotNull() & F.col("day").isNotNull()).groupBy(member, "day").agg(F.max(name).alias(name))
    order = Window.partitionBy(member).orderBy("day")
    earlier = F.last(name, ignorenulls=True).over(order)
    later = F.first(name, ignorenulls=True).over(order.rowsBetween(0, Window.unboundedFollowing))
    filled = days.select(member, "day", F.coalesce(earlier, later).alias(name))
    previous = F.lag(name).over(order)
    starts = filled.withColumn("starts", (F.row_number().over(order) == 1) | ~F.col(name).eqNullSafe(previous)).where("starts")
    until = F.lead("day").over(order)
    return starts.select(member, name, F.col("day").alias("valid_from"), until.alias("valid_to"), until.isNull().alias("is_current"))


def merge_history(stored: DataFrame, named_days: DataFrame, member: str, name: str, surrogate_key: str) -> DataFrame:
    """Add days to a stored history; versions that stay keep their keys.

    Each stored version counts as one named day, its first, so batches loaded
    in ascending order of days give the same versions as one load, and loading
    a batch again changes nothing.
    """
    known = stored.select(member, F.col("valid_from").alias("day"), name)
    versions = name_versions(known.unionByName(named_days.select(member, "day", name)), member, name)
    keyed = versions.join(stored.select(member, "valid_from", surrogate_key), [member, "valid_from"], "left").checkpoint()
    # A member's name holds no null character, so the joined text is unique.
    added = keyed.where(F.col(surrogate_key).isNull()).drop(surrogate_key).withColumn("version", F.concat_ws("\0", member, "valid_from"))
    numbered = assign_dense_keys(added, "version", surrogate_key, next_key(stored, surrogate_key), materialize=False)
    return keyed.where(F.col(surrogate_key).isNotNull()).unionByName(numbered.drop("version"))
