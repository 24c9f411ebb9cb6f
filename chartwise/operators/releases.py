"""What releases bring: how soon and how high a new track charts, and the daily
counters of every tracked song's video."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartwise.functions.numeric import safe_ratio
from chartwise.functions.text import clean, parse_iso_date
from chartwise.operators.identity import active_master
from chartwise.operators.scoring import resolve_entries, track_video_stats
from chartwise.operators.upsert import snapshot_upsert
from chartwise.operators.videos import video_daily_counters


def comeback_report(points: DataFrame, resolution: DataFrame, track_master: DataFrame, snapshots_raw: DataFrame,
                    start: str, end: str) -> DataFrame:
    """One row per active track released from ``start`` to ``end``, uncharted ones included.

    Chart entries before the release don't count.  ``chart_points_28d`` covers the
    first 28 days.  The artist's gains compare the snapshots of the release day and of
    exactly seven days later, and are NULL when either is missing.
    """
    releases = (active_master(track_master, "release_date")
                .withColumn("release_date", parse_iso_date("release_date"))
                .where(F.col("release_date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
                .select("track_id", "artist_name_en", "track_name", "agency", "release_date"))
    named = points.where(F.col("artist_name").isNotNull() & F.col("track_name").isNotNull()
                         & (F.col("date") <= F.lit(end).cast("date")))
    charted = (resolve_entries(named, resolution).select("track_id", "date", "label", "rank", "points")
               .join(releases.select("track_id", "release_date"), "track_id")
               .where(F.col("date") >= F.col("release_date"))
               .groupBy("track_id").agg(
                   F.min("date").alias("first_charted"), F.min("rank").alias("best_rank"),
                   F.sum(F.when(F.col("date") < F.date_add("release_date", 28), F.col("points"))).alias("points"),
                   F.size(F.collect_set("label")).alias("labels")))
    counters = snapshot_upsert(snapshots_raw).select(
        "date", "agency", F.col("artist_name").alias("artist_name_en"), "youtube_subscribers", "youtube_total_views")

    def gain(counter: str):
        return (F.max(F.when(F.col("day") == 7, F.col(counter))) - F.max(F.when(F.col("day") == 0, F.col(counter))))

    gains = (releases.select("track_id", "agency", "artist_name_en", "release_date",
                             F.explode(F.array(F.lit(0), F.lit(7))).alias("day"))
             .withColumn("date", F.date_add("release_date", F.col("day")))
             .join(counters, ["agency", "artist_name_en", "date"])
             .groupBy("track_id").agg(gain("youtube_subscribers").alias("subscribers_gain_7d"),
                                      gain("youtube_total_views").alias("views_gain_7d")))
    return releases.join(charted, "track_id", "left").join(gains, "track_id", "left").select(
        "track_id", "artist_name_en", "track_name", "agency", "release_date", "first_charted",
        F.datediff("first_charted", "release_date").alias("days_to_chart"), "best_rank",
        F.coalesce("points", F.lit(0)).cast("bigint").alias("chart_points_28d"),
        F.coalesce("labels", F.lit(0)).cast("int").alias("platforms_hit"), "subscribers_gain_7d", "views_gain_7d")


def track_daily_fact(spark: SparkSession, videos_raw: DataFrame, track_master: DataFrame, as_of: str) -> DataFrame:
    """Per tracked song and day up to ``as_of``: its video's counters and their gains.

    Each track follows the video it has on ``as_of``.  Earlier values are those of
    exactly 7, 14 or 28 days before, found in one window per track (one row a day), so
    a missing day gives NULL and is never replaced by its neighbour.
    """
    followed = track_video_stats(spark, videos_raw, track_master, as_of).select(
        "track_id", F.col("youtube_video_id").alias("video_id"))
    released = (track_master.select(clean("track_id").alias("track_id"), parse_iso_date("release_date").alias("release_date"))
                .groupBy("track_id").agg(F.max("release_date").alias("release_date")))
    days = video_daily_counters(videos_raw.where(F.col("date") <= F.lit(as_of).cast("date")))
    rows = days.join(followed, "video_id").join(released, "track_id", "left")
    by_day = Window.partitionBy("track_id").orderBy(F.unix_date("date"))

    def ago(counter: str, n: int):
        return F.max(counter).over(by_day.rangeBetween(-n, -n))

    gains = {f"{short}_{n}d": F.col(counter) - ago(counter, n)
             for short, counter in (("views", "view_count"), ("likes", "like_count"), ("comments", "comment_count"))
             for n in (7, 28)}
    rows = rows.withColumns({**gains, "views_7d_before": ago("view_count", 7) - ago("view_count", 14)})
    return rows.select(
        "date", "track_id", F.col("video_id").alias("youtube_video_id"),
        F.datediff("date", "release_date").alias("days_since_release"),
        F.col("view_count").alias("youtube_views_cum"), F.col("like_count").alias("youtube_likes_cum"),
        F.col("comment_count").alias("youtube_comments_cum"), *gains,
        safe_ratio(F.col("likes_7d") + F.col("comments_7d"), "views_7d").alias("engagement_rate_7d"),
        (safe_ratio("views_7d", "views_7d_before") - F.lit(1.0)).alias("weekly_growth"))
