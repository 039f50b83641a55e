"""Dealers that may be registered twice: different IDs that used one name at overlapping times."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starkiln.functions.columns import strip_blanks
from starkiln.operators.keys import assign_dense_keys
from starkiln.plans.quality import nfc

#: Days with sales that make a bucket of time.
BUCKET_DAYS = 64


def name_periods(sales: DataFrame) -> DataFrame:
    """The first and last day on which each dealer ID used each name, names compared without case, outer blanks and Unicode form."""
    used = sales.where("Dealer_ID IS NOT NULL AND DealerName IS NOT NULL AND Date_ID IS NOT NULL")
    exact = used.groupBy("Dealer_ID", "DealerName").agg(F.min("Date_ID").alias("start"), F.max("Date_ID").alias("stop"))
    named = exact.withColumn("name", F.lower(strip_blanks(nfc(F.col("DealerName"))))).where("name <> ''")
    return named.groupBy("name", "Dealer_ID").agg(F.min("start").alias("start"), F.max("stop").alias("stop"))


def dealers_sharing_a_name(sales: DataFrame, bucket_days: int = BUCKET_DAYS) -> DataFrame:
    """Pairs of dealer IDs whose periods of use of a name overlap, if only on one day.

    Days are numbered in their order and cut into buckets. A period joins
    others of its name within each bucket it touches, and a pair counts in the
    bucket where its overlap begins, so no join is on a name alone and each
    pair comes once.
    """
    periods = name_periods(sales).checkpoint()
    days = assign_dense_keys(periods.select(F.explode(F.array("start", "stop")).alias("day")).distinct(), "day", "number", 0)
    bucket = F.expr(f"number DIV {bucket_days}")
    placed = (periods.join(days.select(F.col("day").alias("start"), bucket.alias("first")), "start")
              .join(days.select(F.col("day").alias("stop"), bucket.alias("last")), "stop")
              .withColumn("bucket", F.explode(F.sequence("first", "last"))))
    a, b = placed.alias("a"), placed.alias("b")
    meet = ((F.col("a.name") == F.col("b.name")) & (F.col("a.bucket") == F.col("b.bucket")) & (F.col("a.Dealer_ID") < F.col("b.Dealer_ID"))
            & (F.col("a.start") <= F.col("b.stop")) & (F.col("b.start") <= F.col("a.stop"))
            & (F.col("a.bucket") == F.greatest("a.first", "b.first")))
    return a.join(b, meet).select(
        F.col("a.name").alias("name"), F.col("a.Dealer_ID").alias("dealer_a"), F.col("b.Dealer_ID").alias("dealer_b"),
        F.greatest("a.start", "b.start").alias("overlap_from"), F.least("a.stop", "b.stop").alias("overlap_to"))
