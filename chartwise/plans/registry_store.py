"""Registries that each run of the identity job takes over from the one before.

Under the store's folder, every table has numbered versions, each named for the last chart day it covers.  A run reads
the newest finished version and writes the next one, so it never overwrites what it reads, and a run that failed half-way leaves
nothing that counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartwise.operators import identity

REGISTRY_ROWS = ["kind", "platform", "external_id", "artist_name_en", "track_name", "match_status", "first_seen", "last_seen", "notes"]


def _versions(spark: SparkSession, folder: str) -> list[str]:
    """Names of the finished versions, oldest first."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = path(folder).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(status.getPath().getParent().getName() for status in fs.globStatus(path(f"{folder}/*/_SUCCESS")) or [])


def stored(spark: SparkSession, root: str, name: str) -> tuple[DataFrame | None, str | None]:
    """The newest version of a table and the last chart day it covers; nothing before the first run."""
    versions = _versions(spark, f"{root}/{name}")
    return (spark.read.parquet(f"{root}/{name}/{versions[-1]}"), versions[-1].split("_")[1]) if versions else (None, None)


def store(df: DataFrame, root: str, name: str, day: str) -> DataFrame:
    """Writes the next version of a table and reads it back."""
    versions = _versions(df.sparkSession, f"{root}/{name}")
    number = int(versions[-1].split("_")[0]) + 1 if versions else 1
    path = f"{root}/{name}/{number:06d}_{day}"
    df.write.mode("overwrite").parquet(path)  # what a failed run left under this number
    return df.sparkSession.read.schema(df.schema).parquet(path)


def mined_ids(t, root: str, kind: str, as_of: str) -> DataFrame:
    """All external IDs of ``kind`` up to ``as_of``.  Only chart days after those of the stored summary are read."""
    before, day = stored(t.spark, root, f"{kind}_ids")
    if before is not None and day >= as_of:
        return identity.summarised_ids(before, kind)
    rows = identity.observed_rows(t.feed_chart, t.daily_chart, t.weekly_chart).where(F.col("date") <= F.lit(as_of).cast("date"))
    if before is not None:
        rows = rows.where(F.col("date") > F.lit(day).cast("date"))
    summary = identity.id_summary(rows, kind)
    if before is not None:
        summary = identity.merged_summaries(before.unionByName(summary), kind)
    return identity.summarised_ids(store(summary, root, f"{kind}_ids", as_of), kind)


def update_registries(t, root: str, as_of: str) -> tuple[DataFrame, DataFrame]:
    """Brings the stored artist and track registries up to ``as_of`` and writes the queue of artist IDs that are still to be confirmed.

    Returns both registries as written.  The result is that of a rebuild from all chart days with the stored registries as
    the previous ones, so confirmations, also those made by hand, stay.
    """
    matches = identity.artist_id_matching(mined_ids(t, root, "artist", as_of), t.artist_roster)
    before, _ = stored(t.spark, root, "artist_registry")
    artists = identity.merge_artist_registry(identity.empty_artist_registry(t.spark) if before is None else before, matches)
    artists = store(artists, root, "artist_registry", as_of)
    confirmed = artists.where("match_status = 'confirmed'").select("platform", "external_artist_id")
    store(identity.artist_review_queue(matches).join(confirmed, ["platform", "external_artist_id"], "left_anti"), root, "artist_review_queue", as_of)
    before, _ = stored(t.spark, root, "track_registry")
    tracks = identity.merge_track_registry(identity.empty_track_registry(t.spark) if before is None else before,
                                           mined_ids(t, root, "track", as_of), artists, t.artist_roster)
    return artists, store(tracks, root, "track_registry", as_of)


def confirm_artists(spark: SparkSession, root: str, confirmations: DataFrame) -> DataFrame:
    """Stores what a person decided: ``confirmations`` has ``platform``, ``external_artist_id`` and ``artist_name_en``.

    Of several names for one ID the first by alphabet counts; IDs that the registry doesn't hold are ignored."""
    registry, day = stored(spark, root, "artist_registry")
    if registry is None:
        raise ValueError(f"no artist registry is stored under {root}")
    by_hand = confirmations.where("artist_name_en is not null").groupBy("platform", "external_artist_id").agg(F.min("artist_name_en").alias("by_hand"))
    rows = registry.join(by_hand, ["platform", "external_artist_id"], "left")
    chosen = F.col("by_hand").isNotNull()
    rows = rows.withColumns({"artist_name_en": F.coalesce("by_hand", "artist_name_en"), "match_status": F.when(chosen, "confirmed").otherwise(F.col("match_status")),
                             "notes": F.when(chosen, "manual").otherwise(F.col("notes"))})
    return store(rows.select(*identity.REGISTRY_COLUMNS), root, "artist_registry", day)


def registry_rows(artists: DataFrame, tracks: DataFrame) -> DataFrame:
    """Both registries in one table; ``kind`` tells them apart."""
    rows = artists.select(F.lit("artist").alias("kind"), "*", F.col("external_artist_id").alias("external_id"), F.lit(None).cast("string").alias("track_name"))
    return rows.select(*REGISTRY_ROWS).unionByName(
        tracks.select(F.lit("track").alias("kind"), "*", F.col("external_track_id").alias("external_id")).select(*REGISTRY_ROWS))
