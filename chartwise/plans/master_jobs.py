"""Master and whole-run jobs: the artist dimension, track candidates, media
refresh, the track master rebuild and the warehouse load."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartwise.operators import identity, masters, media, upsert, videos
from chartwise.plans import identity_jobs, ranking_jobs
from chartwise.plans.common import resolve_as_of, tables
from chartwise.plans.warehouse import FACTS, refresh_dimension, upsert_fact, write_dated
from chartwise.session import cut_lineage, output_folder
from chartwise.sources.tables import Tables


def dimension_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned artist dimension: both roster files, every row, status upper-cased."""
    return masters.artist_dimension(tables(spark, folder).artist_roster)


def track_seed(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return masters.track_seed(t.artist_roster, t.video_selections, t.feed_chart, t.daily_chart, t.weekly_chart)


def media_enrichment(spark: SparkSession, folder: str) -> DataFrame:
    """Refreshed media in one long table: (kind, key, url, source) for artist images,
    track artwork and agency logos."""
    t = tables(spark, folder)
    images = media.artist_image_choice(t.artist_roster, t.daily_chart, t.artist_snapshots).select(
        F.lit("artist_image").alias("kind"), F.col("artist_name_en").alias("key"), F.col("image_url").alias("url"),
        "source")
    art = media.track_artwork_choice(t.track_master, t.feed_chart, t.daily_chart).select(
        F.lit("track_artwork").alias("kind"), F.col("track_id").alias("key"), F.col("artwork_url").alias("url"),
        "source")
    logos = media.agency_logo_backfill(t.agency_logos, t.artist_roster).select(
        F.lit("agency_logo").alias("kind"), F.col("agency").alias("key"), F.col("logo_url").alias("url"), "source")
    return images.unionByName(art).unionByName(logos)


def track_master_rebuild(spark: SparkSession, folder: str, as_of: str | None = None) -> DataFrame:
    """The canonical track master rebuilt from the registries and the stored master."""
    t = tables(spark, folder)
    return rebuilt_master(t, identity_jobs.track_registry(t, identity_jobs.artist_registry(t)), resolve_as_of(t, as_of))


def rebuilt_master(t: Tables, track_registry: DataFrame, as_of: str) -> DataFrame:
    canonical = identity.canonical_tracks(track_registry)
    artists = masters.roster_artists(t.artist_roster)
    cols = ["track_id", "agency", "sub_agency", "artist_name_en", "track_name", "youtube_video_id", "artwork_url",
            "status"]
    candidates = canonical.join(artists, "artist_name_en", "left").select(
        "track_id", "agency", "sub_agency", "artist_name_en", "track_name",
        F.lit(None).cast("string").alias("youtube_video_id"), F.lit(None).cast("string").alias("artwork_url"),
        F.lit("active").alias("status"))
    best = videos.track_best_video(t.video_selections, t.track_master.select(*cols).unionByName(
        candidates.join(t.track_master.select("track_id"), "track_id", "left_anti")), as_of)
    return masters.rebuild_track_master(t.track_master, canonical, artists, best)


def warehouse_load(spark: SparkSession, folder: str, target_root: str | None = None) -> DataFrame:
    """Loads every table into the warehouse; returns the rows of each written table and how many were rejected."""
    root = target_root or output_folder(spark, "warehouse")
    loaded = {r["fact"]: r["rejected"] for r in run_warehouse_load(spark, folder, root)}
    counts = [spark.read.parquet(os.path.join(root, name)).agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(name).alias("table"), "rows", F.lit(loaded.get(name, 0)).cast("bigint").alias("rejected"))
        for name in (*loaded, "dim_artist", "dim_track")]
    return reduce(DataFrame.unionByName, counts)


def run_warehouse_load(spark: SparkSession, folder: str, target_root: str) -> list[dict]:
    """Write every fact (upserted, partitioned by date) and both dimensions (replaced)
    under ``target_root``; returns per-fact row and rejection counts."""
    t = tables(spark, folder)
    reports = [upsert_fact(spark, getattr(t, table), spec, os.path.join(target_root, spec.name))
               for table, spec in FACTS.items()]
    refresh_dimension(masters.artist_dimension(t.artist_roster), os.path.join(target_root, "dim_artist"))
    refresh_dimension(upsert.clean_strings(t.track_master), os.path.join(target_root, "dim_track"))
    return reports


def run_song_rankings(spark: SparkSession, folder: str, target_root: str, as_of: str | None = None) -> None:
    """The daily ranking job: dated TOP and HOT lists, upserted into the ranking fact."""
    ranks = cut_lineage(ranking_jobs.song_rankings_daily(spark, folder, as_of))
    write_dated(ranks.where(F.col("rank_type") == "top"), os.path.join(target_root, "top_songs"))
    write_dated(ranks.where(F.col("rank_type") == "hot"), os.path.join(target_root, "hot_songs"))
    write_dated(ranks, os.path.join(target_root, "fact_song_rank_daily"))


def run_index(spark: SparkSession, folder: str, target_root: str, as_of: str | None = None) -> None:
    """The daily index job: the dated index and the dated change log."""
    t = tables(spark, folder)
    d = resolve_as_of(t, as_of)
    idx = ranking_jobs.other_agency_index(spark, folder, d).withColumn("date", F.lit(d).cast("date"))
    log = ranking_jobs.index_change_log(spark, folder, end=d).where(F.col("date") == F.lit(d).cast("date"))
    write_dated(idx, os.path.join(target_root, "other_agency_index"))
    write_dated(log, os.path.join(target_root, "index_change_log"))
