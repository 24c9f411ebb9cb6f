"""Video jobs: candidates, velocity lists, report lists, best video per track,
counter deltas, engagement rates and lists built from landed responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chartwise.operators import collection, videos
from chartwise.plans.common import resolve_as_of, tables
from chartwise.sources import landed as L


def music_video_candidates(spark: SparkSession, folder: str, as_of: str | None = None) -> DataFrame:
    t = tables(spark, folder)
    return videos.music_video_candidates(t.video_selections, resolve_as_of(t, as_of))


def trending_videos(spark: SparkSession, folder: str, as_of: str | None = None, n: int = 80) -> DataFrame:
    t = tables(spark, folder)
    return videos.trending_videos(t.video_selections, resolve_as_of(t, as_of), n)


def most_viewed_videos(spark: SparkSession, folder: str, as_of: str | None = None, n: int = 200) -> DataFrame:
    t = tables(spark, folder)
    return videos.most_viewed_videos(t.video_selections, resolve_as_of(t, as_of), n)


def track_best_video(spark: SparkSession, folder: str, as_of: str | None = None) -> DataFrame:
    t = tables(spark, folder)
    return videos.track_best_video(t.video_selections, t.track_master, resolve_as_of(t, as_of))


def video_counter_deltas(spark: SparkSession, folder: str) -> DataFrame:
    return videos.video_counter_deltas(tables(spark, folder).video_selections)


def video_engagement_rates(spark: SparkSession, folder: str) -> DataFrame:
    return videos.video_engagement_rates(tables(spark, folder).video_selections)


def hot_videos_per_channel(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return videos.hot_videos_per_channel(L.flatten_uploads(t.landed_responses), L.flatten_video_details(t.landed_responses))


def video_lists_from_landed(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    lr = t.landed_responses
    uploads = L.flatten_uploads(lr)
    details = L.flatten_video_details(lr)
    hot = videos.hot_videos_per_channel(uploads, details)
    return videos.video_lists_from_landed(uploads, hot, details, L.flatten_channel_stats(lr), t.artist_roster)


def channel_top_views(spark: SparkSession, folder: str) -> DataFrame:
    """Per channel and day: its most viewed videos from landed search responses."""
    t = tables(spark, folder)
    return videos.channel_top_views(L.flatten_searches(t.landed_searches), L.flatten_video_details(t.landed_responses),
                                    t.artist_roster)


def video_collection(spark: SparkSession, folder: str) -> DataFrame:
    """All three lists of a channel's day (recent, hot music videos, most viewed), one row per list entry."""
    return video_lists_from_landed(spark, folder).unionByName(channel_top_views(spark, folder))


def uploads_flatten(spark: SparkSession, folder: str) -> DataFrame:
    return L.flatten_uploads(tables(spark, folder).landed_responses)


def video_details_collection(spark: SparkSession, folder: str) -> DataFrame:
    return L.flatten_video_details(tables(spark, folder).landed_responses)


def channel_stats_collection(spark: SparkSession, folder: str) -> DataFrame:
    return L.flatten_channel_stats(tables(spark, folder).landed_responses)


def daily_chart_flatten(spark: SparkSession, folder: str) -> DataFrame:
    return L.flatten_daily_chart(tables(spark, folder).landed_responses)


def weekly_chart_flatten(spark: SparkSession, folder: str) -> DataFrame:
    return L.flatten_weekly_chart(tables(spark, folder).landed_responses)


def feed_chart_collection(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return collection.feed_chart_collection(t.landed_responses, t.artist_roster)


def pageview_weekly_sums(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return collection.pageview_weekly_sums(t.landed_responses, t.artist_roster)


def snapshot_collection(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return collection.snapshot_collection(t.landed_responses, t.artist_roster)


def price_collection(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    bars, _ = collection.price_collection(t.landed_responses, t.share_prices)
    return bars
