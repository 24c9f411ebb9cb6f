"""The daily run on newly landed responses: each step works on what the earlier steps wrote.

Landed rows are written to their own dated outputs and read together with the stored
tables, so the stored history is never copied.  A rerun into the same folder replaces
the landed days and doubles no row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartwise.operators import collection, identity
from chartwise.plans import identity_jobs, master_jobs, ranking_jobs, report_jobs, video_jobs
from chartwise.plans.common import tables
from chartwise.plans.warehouse import written, written_by_day
from chartwise.session import output_folder
from chartwise.sources import landed as L
from chartwise.sources.tables import Tables

RANKED = ("feed_chart", "daily_chart", "weekly_chart", "video_selections")
COLLECTED = (*RANKED, "artist_snapshots", "share_prices")


def _flag(name: str):
    return F.when(F.col(name), F.lit("1")).when(~F.col(name), F.lit("0"))


def _landed(t: Tables, name: str) -> DataFrame:
    """The rows that landed responses hold for table ``name``."""
    if name == "feed_chart":
        return collection.feed_chart_collection(t.landed_responses, t.artist_roster).withColumn(
            "is_kpop_genre", _flag("is_kpop_genre"))
    if name == "daily_chart":
        return L.flatten_daily_chart(t.landed_responses).withColumn("is_new", _flag("is_new"))
    if name == "weekly_chart":
        return L.flatten_weekly_chart(t.landed_responses).where(F.col("chart_date").isNotNull()).distinct()
    if name == "video_selections":
        return video_jobs.video_collection(t.spark, t).withColumnRenamed("published_date", "published_at")
    if name == "artist_snapshots":
        return collection.snapshot_collection(t.landed_responses, t.artist_roster)
    return collection.price_collection(t.landed_responses, t.share_prices)[0]


def _loaded_after(rows: DataFrame, stored: DataFrame) -> DataFrame:
    """``rows`` in the columns of ``stored``, stamped as loaded after everything there; absent columns are NULL."""
    if "loaded_at" in stored.columns:
        newest = stored.agg((F.max("loaded_at") + F.expr("interval 1 second")).alias("_next"))
        rows = rows.join(F.broadcast(newest), how="left").withColumn(
            "loaded_at", F.coalesce("_next", F.current_timestamp()))
    return rows.select(*[(F.col(f.name) if f.name in rows.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                         for f in stored.schema])


def _day(name: str) -> str:
    return "chart_date" if name == "weekly_chart" else "date"


def _named(rows: DataFrame, artist_id: str, platform: str, registry: DataFrame, roster: DataFrame) -> DataFrame:
    """Chart rows with the artist name, status and agency that the registry gives their artist ID."""
    bare = rows.drop("artist_name_master", "match_status", "agency", "sub_agency").withColumns(
        {"platform": F.lit(platform), "external_artist_id": F.col(artist_id)})
    return identity.enrich_via_registry(bare, registry, roster).select(*rows.columns)


def load_and_reconcile(t: Tables, names: tuple[str, ...], as_of: str, root: str) -> Tables:
    """Loads the landed rows, writes the registries, the review queue, the named charts and the rebuilt
    track master under ``root``, and returns the tables that later steps read."""
    landed = {n: written_by_day(_loaded_after(_landed(t, n), getattr(t, n)), f"{root}/landed/{n}", _day(n)) for n in names}
    extended = t.replaced(**{n: getattr(t, n).unionByName(rows) for n, rows in landed.items()})
    artists, tracks = identity_jobs.write_registries(extended, root)
    master = written(master_jobs.rebuilt_master(extended, tracks, as_of), f"{root}/track_master")
    named = {}
    for n, artist_id, platform in (("daily_chart", "line_artist_id", "line"),
                                   ("weekly_chart", "spaceshower_artist_id", "spaceshower")):
        rows = _named(landed[n], artist_id, platform, artists, t.artist_roster)
        named[n] = getattr(t, n).unionByName(written_by_day(rows, f"{root}/named/{n}", _day(n)))
    return extended.replaced(track_master=master, **named)


def _landed_day(t: Tables) -> str:
    return str(t.landed_responses.agg(F.max("fetch_date")).first()[0])


def _rankings(t: Tables, as_of: str, root: str) -> DataFrame:
    return written_by_day(ranking_jobs.song_rankings_daily(t.spark, t, as_of), f"{root}/song_rankings")


def landed_day_rankings(spark: SparkSession, folder: str, target_root: str | None = None) -> DataFrame:
    """TOP and HOT songs of the newest landed day, from the extended charts and videos and the rebuilt master."""
    t = tables(spark, folder)
    root, as_of = target_root or output_folder(spark, "landed-day"), _landed_day(t)
    ranked = _rankings(load_and_reconcile(t, RANKED, as_of, root), as_of, root)
    return ranked.where(F.col("date") == F.lit(as_of).cast("date"))


def daily_refresh(spark: SparkSession, folder: str, target_root: str | None = None) -> DataFrame:
    """The whole daily run; returns the rows that each step wrote for the newest landed day."""
    t = tables(spark, folder)
    root, as_of = target_root or output_folder(spark, "daily-run"), _landed_day(t)
    t = load_and_reconcile(t, COLLECTED, as_of, root)
    day = F.lit(as_of).cast("date")
    _, failed = collection.price_collection(t.landed_responses, t.share_prices)
    steps = {f"load.{n}": spark.read.parquet(f"{root}/landed/{n}") for n in COLLECTED}
    steps |= {f"identity.{n}": spark.read.parquet(f"{root}/{n}")
              for n in ("artist_registry", "track_registry", "artist_review_queue", "track_master")}
    rankings = _rankings(t, as_of, root)
    steps |= {
        "load.failed_symbols": written_by_day(failed, f"{root}/failed_symbols"),
        "load.unparsed_feed_responses": collection.feed_chart_unparsed(t.landed_responses),
        "score.song_rankings": rankings,
        "index.members": written_by_day(ranking_jobs.other_agency_index(spark, t, as_of).withColumn("date", day),
                                        f"{root}/other_agency_index"),
        "report.document": written(report_jobs.daily_report(spark, t, as_of, rankings.where(F.col("date") == day)), f"{root}/daily_report"),
        "check.alerts": written_by_day(report_jobs.collection_alerts(spark, t, as_of, as_of), f"{root}/collection_alerts"),
    }
    counts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("step"), "rows") for name, df in steps.items()]
    return reduce(DataFrame.unionByName, counts)
