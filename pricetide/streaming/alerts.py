"""Price-cut alerts from a stream of listing versions.

Every micro-batch is added to a log of versions. The timelines of the listings that it
touches are then rebuilt from that log, and their alerts are compared with those told
before; only differences are written, to a log folder of the micro-batch that a replay
replaces. A late version thereby corrects or takes back alerts, whenever it comes.

An alert is stored with the end that it has by what is known at the time: its offer's
end, or the day from which the low price counts as normal. So no timer has to fire when
that day passes, and a listing without news costs nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricetide.operators.intervals import DEFAULT_AS_OF
from pricetide.plans.history import ALERT_COLUMNS, alerts_as_of, promotion_alerts
from pricetide.session import cut_lineage
from pricetide.sources.schemas import SOURCES
from pricetide.streaming.jobs import read_log, run_available, source_stream, stream_root, write_batch

#: ``told``: the alert stands; false takes back one that was told before.
CHANGES = f"listing_id long, {ALERT_COLUMNS}, told boolean"


def standing_alerts(told: DataFrame) -> DataFrame:
    """The alerts that stand after all changes in the log ``told``."""
    latest = told.groupBy("listing_id", "starts_at").agg(F.max_by(F.struct(*told.columns), "batch_id").alias("last"))
    return latest.select("last.*").where("told").drop("told", "batch_id")


def alert_changes(spark: SparkSession, number: int, versions: str, log: str, max_days: int) -> DataFrame:
    """The alerts that are new or changed by batch ``number`` of the log ``versions``, and those
    taken back, against the alerts that earlier batches wrote to ``log``."""
    seen = read_log(spark, versions, SOURCES["product_listings_history"])
    if number == 0:
        return promotion_alerts(seen.where("batch_id = 0"), max_days).withColumn("told", F.lit(True))
    touched = seen.where(F.col("batch_id") == number).select("listing_id").distinct()
    history = seen.where(F.col("batch_id") <= number).join(touched, "listing_id", "left_semi")
    after = cut_lineage(promotion_alerts(history, max_days))
    earlier = read_log(spark, log, T.StructType.fromDDL(CHANGES)).where(F.col("batch_id") < number)
    before = standing_alerts(earlier.join(touched, "listing_id", "left_semi"))
    gone = before.join(after, ["listing_id", "starts_at"], "left_anti")
    return after.subtract(before).withColumn("told", F.lit(True)).unionByName(gone.withColumn("told", F.lit(False)))


def stream_promotion_alerts(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, max_days: int = 60,
                            files_per_batch: int | None = None) -> DataFrame:
    """Alerts on price cuts as listing versions stream in, each followed until the price
    returns, the offer ends or the low price has lasted ``max_days``.

    Returns the alerts opened by ``as_of`` with their outcome by then.
    """
    root = stream_root(spark, f"price_cut_alerts_{max_days}", folder)
    versions, log = f"{root}/versions", f"{root}/log"

    def handle(batch: DataFrame, number: int) -> None:
        write_batch(batch, number, versions)
        write_batch(alert_changes(spark, number, versions, log, max_days), number, log)

    run_available(source_stream(spark, folder, "product_listings_history", files_per_batch).writeStream.foreachBatch(handle), root)
    return alerts_as_of(standing_alerts(read_log(spark, log, T.StructType.fromDDL(CHANGES))), as_of)
