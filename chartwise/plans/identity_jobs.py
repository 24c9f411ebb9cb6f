"""Identity jobs: observed external IDs, the matching cascade, registries, the
review queue, canonical tracks, master coverage and registry re-enrichment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartwise.functions.text import clean
from chartwise.operators import charts, identity
from chartwise.plans.common import tables
from chartwise.plans.warehouse import written
from chartwise.session import output_folder, saved_once


def observed_artist_ids(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return identity.observed_artist_ids(t.feed_chart, t.daily_chart, t.weekly_chart)


def observed_track_ids(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return identity.observed_track_ids(t.feed_chart, t.daily_chart, t.weekly_chart)


def _observed(t) -> DataFrame:
    return identity.observed_values(t.feed_chart, t.daily_chart, t.weekly_chart)


def _matches(t, observed: DataFrame | None = None) -> DataFrame:
    return identity.artist_id_matching(identity.artist_ids(_observed(t) if observed is None else observed), t.artist_roster)


def artist_id_matching(spark: SparkSession, folder: str) -> DataFrame:
    return _matches(tables(spark, folder)).drop("roster_file")


def artist_registry(t, previous: DataFrame | None = None) -> DataFrame:
    prev = previous if previous is not None else identity.empty_artist_registry(t.spark)
    return identity.merge_artist_registry(prev, _matches(t))


def artist_registry_build(spark: SparkSession, folder: str) -> DataFrame:
    """The artist registry built from all chart history, starting empty."""
    return artist_registry(tables(spark, folder))


def artist_review_queue(spark: SparkSession, folder: str) -> DataFrame:
    return identity.artist_review_queue(_matches(tables(spark, folder)))


def track_registry(t, artist_reg: DataFrame, previous: DataFrame | None = None, observed: DataFrame | None = None) -> DataFrame:
    prev = previous if previous is not None else identity.empty_track_registry(t.spark)
    return identity.merge_track_registry(prev, identity.track_ids(_observed(t) if observed is None else observed), artist_reg, t.artist_roster)


def track_registry_build(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return track_registry(t, artist_registry(t))


def canonical_tracks(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return identity.canonical_tracks(track_registry(t, artist_registry(t)))


def _enriched(t, registry: DataFrame) -> DataFrame:
    # Storefront rows keep the names they were stored with, so that table isn't read.
    entries = charts.chart_entries(t.feed_chart.where(F.lit(False)), t.daily_chart, t.weekly_chart)
    entries = entries.withColumn("platform", F.col("label")).drop("agency")
    enriched = identity.enrich_via_registry(entries, registry, t.artist_roster)
    return enriched.select("label", "chart_id", "date", "rank", "track_name", "external_artist_id",
                           "artist_name_master", "match_status", "agency", "sub_agency")


def chart_registry_enrichment(spark: SparkSession, folder: str) -> DataFrame:
    """Current genre and weekly entries re-enriched through the artist registry."""
    t = tables(spark, folder)
    return _enriched(t, artist_registry(t))


def write_registries(t, target_root: str) -> tuple[DataFrame, DataFrame]:
    """Mines all chart history and writes the artist registry, the track registry and the
    review queue under ``target_root``, replacing those of an earlier run; returns both registries as written.

    The charts are read once: both registries are built from the same distinct IDs and names."""
    observed = saved_once(_observed(t), "observed-values")
    matches = written(_matches(t, observed), f"{target_root}/artist_matches")
    artists = written(identity.merge_artist_registry(identity.empty_artist_registry(t.spark), matches),
                      f"{target_root}/artist_registry")
    written(identity.artist_review_queue(matches), f"{target_root}/artist_review_queue")
    return artists, written(track_registry(t, artists, observed=observed), f"{target_root}/track_registry")


def chart_id_mining(spark: SparkSession, folder: str, target_root: str | None = None) -> DataFrame:
    """The identity job: writes the registries and the review queue, then the genre and weekly
    chart entries with the names and agencies that the registry gives them, and returns those entries."""
    t = tables(spark, folder)
    root = target_root or output_folder(spark, "identity")
    artists, _ = write_registries(t, root)
    return written(_enriched(t, artists), f"{root}/enriched_charts")


def track_master_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Tracks per platform of the stored master, with video, artwork and active counts."""
    m = tables(spark, folder).track_master.select(
        clean("track_id").alias("track_id"), clean("platforms").alias("platforms"),
        clean("youtube_video_id").isNotNull().alias("has_video"), clean("artwork_url").isNotNull().alias("has_art"),
        (clean("status").isNull() | (F.lower(clean("status")) == "active")).alias("is_active"))
    per_platform = m.select("*", F.explode(F.split(F.coalesce("platforms", F.lit("")), r"\|")).alias("p")) \
                    .withColumn("platform", clean("p")).where(F.col("platform").isNotNull())
    both = per_platform.select("platform", "track_id", "has_video", "has_art", "is_active").unionByName(
        m.select(F.lit("all").alias("platform"), "track_id", "has_video", "has_art", "is_active"))
    return both.groupBy("platform").agg(
        F.count_distinct("track_id").alias("tracks"),
        F.count_distinct(F.when(F.col("has_video"), F.col("track_id"))).alias("with_video"),
        F.count_distinct(F.when(F.col("has_art"), F.col("track_id"))).alias("with_artwork"),
        F.count_distinct(F.when(F.col("is_active"), F.col("track_id"))).alias("active"))


def unresolved_artists(spark: SparkSession, folder: str) -> DataFrame:
    """Real roster artists still lacking a storefront artist ID or a channel ID."""
    r = tables(spark, folder).artist_roster.select(
        clean("agency").alias("agency"), clean("artist_name_en").alias("artist_name_en"),
        clean("apple_artist_id").alias("apple"), clean("youtube_channel_id").alias("youtube"))
    r = r.where(F.col("artist_name_en").isNotNull() & ~F.col("artist_name_en").startswith("("))
    per = r.groupBy("agency", "artist_name_en").agg(F.count("apple").alias("n_apple"), F.count("youtube").alias("n_yt"))
    missing = F.array(F.when(F.col("n_apple") == 0, F.lit("apple")), F.when(F.col("n_yt") == 0, F.lit("youtube")))
    return per.select("agency", "artist_name_en", F.explode(F.filter(missing, lambda x: x.isNotNull())).alias("platform"))


def registry_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per platform and match status of the artist and track registries built
    from all chart history: how much of what the charts show is reconciled."""
    t = tables(spark, folder)
    areg = artist_registry(t)
    treg = track_registry(t, areg)
    parts = areg.select(F.lit("artist").alias("registry"), "platform", "match_status").unionByName(
        treg.select(F.lit("track").alias("registry"), "platform", "match_status"))
    return parts.groupBy("registry", "platform", "match_status").agg(F.count(F.lit(1)).alias("rows"))
