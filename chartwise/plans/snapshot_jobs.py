"""Snapshot analytics jobs: lags, deltas, growth, alerts, strength scores,
leaderboards and the power-price correlation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chartwise.operators import media, metrics, videos
from chartwise.plans.common import points, resolve_as_of, tables, window_start


def artist_snapshot_lag(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.artist_snapshot_lag(tables(spark, folder).artist_snapshots)


def artist_metrics_7d(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.artist_metrics_7d(tables(spark, folder).artist_snapshots)


def artist_counter_deltas(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.artist_counter_deltas(tables(spark, folder).artist_snapshots)


def artist_weekly_growth(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.artist_weekly_growth(tables(spark, folder).artist_snapshots)


def agency_power_daily(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.agency_power_daily(tables(spark, folder).artist_snapshots)


def agency_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return metrics.agency_leaderboard(t.artist_snapshots, t.agency_logos)


def artist_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return metrics.artist_leaderboard(t.artist_snapshots, t.artist_roster)


def threshold_alerts(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.threshold_alerts(tables(spark, folder).artist_snapshots)


def artist_strength_score(spark: SparkSession, folder: str, as_of: str | None = None,
                          method: str = "minmax") -> DataFrame:
    t = tables(spark, folder)
    return metrics.artist_strength_score(t.artist_snapshots, resolve_as_of(t, as_of), method)


def agency_strength_score(spark: SparkSession, folder: str, as_of: str | None = None,
                          method: str = "minmax") -> DataFrame:
    t = tables(spark, folder)
    return metrics.agency_strength_score(t.artist_snapshots, resolve_as_of(t, as_of), method)


def power_price_correlation(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return metrics.power_price_correlation(t.artist_snapshots, t.share_prices)


def three_layer_score(spark: SparkSession, folder: str, as_of: str | None = None) -> DataFrame:
    t = tables(spark, folder)
    d = resolve_as_of(t, as_of)
    return metrics.three_layer_score(t.artist_snapshots, videos.video_snapshot(t.video_selections, d),
                                     points(t, window_start(d), storefronts=None), d)


def artist_image_choice(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return media.artist_image_choice(t.artist_roster, t.daily_chart, t.artist_snapshots)


def track_artwork_choice(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return media.track_artwork_choice(t.track_master, t.feed_chart, t.daily_chart)


def agency_logo_backfill(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return media.agency_logo_backfill(t.agency_logos, t.artist_roster)
