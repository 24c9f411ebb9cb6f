"""Collection completeness and alerts: absent (NULL) differs from empty (0)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartwise.operators.charts import feed_current, weekly_current
from chartwise.operators.scoring import as_of_days
from chartwise.operators.upsert import daily_chart_upsert, price_upsert, snapshot_upsert, video_upsert


def collection_completeness(spark, snapshots_raw, videos_raw, feed_raw, daily_raw, prices_raw, weekly_raw,
                            start: str, end: str) -> DataFrame:
    """Per day: current rows and filled-column counts of each dataset, NULL when a
    dataset has no rows that day; the weekly edition in force and its size.

    Only rows of the range are reduced to current ones, as all keys include the day."""
    in_range = F.col("date").between(F.lit(start).cast("date"), F.lit(end).cast("date"))
    snapshots_raw, videos_raw, feed_raw, daily_raw, prices_raw = (
        rows.where(in_range) for rows in (snapshots_raw, videos_raw, feed_raw, daily_raw, prices_raw))
    days = as_of_days(spark, start, end).withColumnRenamed("as_of", "date")
    snap = snapshot_upsert(snapshots_raw).groupBy("date").agg(
        F.count(F.lit(1)).alias("snapshot_rows"), F.count("youtube_subscribers").alias("youtube_filled"),
        F.count("wikipedia_pv_ja").alias("wiki_ja_filled"), F.count("wikipedia_pv_en").alias("wiki_en_filled"))
    vids = video_upsert(videos_raw).groupBy("date").agg(F.count(F.lit(1)).alias("video_rows"))
    feed = feed_current(feed_raw).groupBy("date").agg(F.count(F.lit(1)).alias("feed_rows"))
    daily = daily_chart_upsert(daily_raw).groupBy("date").agg(F.count(F.lit(1)).alias("daily_rows"))
    price = price_upsert(prices_raw).groupBy("date").agg(F.count(F.lit(1)).alias("price_rows"))
    editions = weekly_current(weekly_raw).groupBy(F.col("chart_date").alias("weekly_edition")).agg(
        F.count(F.lit(1)).alias("weekly_rows"))
    in_force = (days.join(F.broadcast(editions), F.col("weekly_edition") <= F.col("date"))
                .groupBy("date").agg(F.max_by(F.struct("weekly_edition", "weekly_rows"), "weekly_edition").alias("w")))
    out = days
    for part in (snap, vids, feed, daily, price):
        out = out.join(part, "date", "left")
    out = out.join(in_force, "date", "left")
    return out.select("date", "snapshot_rows", "youtube_filled", "wiki_ja_filled", "wiki_en_filled", "video_rows",
                      "feed_rows", "daily_rows", "price_rows", F.col("w.weekly_edition").alias("weekly_edition"),
                      F.col("w.weekly_rows").alias("weekly_rows"))


def collection_alerts(completeness: DataFrame) -> DataFrame:
    """One row per (day, signal) raised: missing or empty snapshot, storefront or genre
    chart, and a snapshot without subscriber values."""
    def empty(c):
        return F.coalesce(F.col(c), F.lit(0)) == 0

    signals = F.array(
        F.when(empty("snapshot_rows"), F.lit("snapshot")),
        F.when(empty("feed_rows"), F.lit("feed_chart")),
        F.when(empty("daily_rows"), F.lit("daily_chart")),
        F.when((F.col("youtube_filled") == 0) & (F.col("snapshot_rows") > 0), F.lit("youtube_empty")),
    )
    return completeness.select("date", F.explode(F.filter(signals, lambda s: s.isNotNull())).alias("signal"))
