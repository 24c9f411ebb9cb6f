"""The weekly power index: agencies compared every Monday by audience and momentum."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartwise.functions.numeric import round_half_up
from chartwise.operators.scoring import TOP_DAYS, entries_by_day
from chartwise.operators.upsert import snapshot_upsert

MONDAY = 2  # as counted by dayofweek
INPUTS = ("subscribers", "view_gain", "page_views", "entries")


def artist_power(points: DataFrame, snapshots_raw: DataFrame, start: str, end: str) -> DataFrame:
    """Per artist and Monday from ``start`` to ``end``: half audience (subscribers), half momentum (the mean
    of 28-day view gain, page views and chart entries of the week), each scaled to 0..1 over that day's artists."""
    series = Window.partitionBy("agency", "artist_name").orderBy(F.unix_date("date"))
    before = F.max("youtube_total_views").over(series.rangeBetween(-28, -28))
    charted = (entries_by_day(points, start, end, TOP_DAYS).where(F.dayofweek("as_of") == MONDAY)
               .groupBy(F.col("as_of").alias("date"), "artist_name").agg(F.count(F.lit(1)).alias("entries")))
    rows = (snapshot_upsert(snapshots_raw).withColumn("view_gain", F.col("youtube_total_views") - before)
            .where((F.dayofweek("date") == MONDAY) & F.col("date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
            .join(charted, ["date", "artist_name"], "left"))
    zero = F.lit(0)
    page_views = F.coalesce("wikipedia_pv_ja", zero) + F.coalesce("wikipedia_pv_en", zero)
    rows = rows.select("date", "agency", "artist_name", F.coalesce("youtube_subscribers", zero).alias("subscribers"),
                       F.coalesce("view_gain", zero).alias("view_gain"), page_views.alias("page_views"),
                       F.coalesce("entries", zero).alias("entries"))
    # One row per Monday.
    bounds = rows.groupBy("date").agg(*(f(c).alias(f"{side}_{c}") for c in INPUTS
                                        for side, f in (("low", F.min), ("high", F.max))))
    scaled = [F.when(F.col(f"high_{c}") == F.col(f"low_{c}"), F.lit(0.0)).otherwise(
        (F.col(c) - F.col(f"low_{c}")) / (F.col(f"high_{c}") - F.col(f"low_{c}"))) for c in INPUTS]
    power = F.lit(0.5) * scaled[0] + F.lit(0.5) * (scaled[1] + scaled[2] + scaled[3]) / 3
    return rows.join(F.broadcast(bounds), "date").select("date", "agency", "artist_name", power.alias("power"))


def weekly_power_index(points: DataFrame, snapshots_raw: DataFrame, start: str, end: str) -> DataFrame:
    """Agencies ranked per Monday by the summed power of their artists, with the change of rank since the
    Monday before.  The three strongest artists are limited early, so a large agency is summed in parallel."""
    artists = artist_power(points, snapshots_raw, start, end)
    strongest = Window.partitionBy("date", "agency").orderBy(F.col("power").desc(), F.col("artist_name"))
    top3 = (artists.withColumn("place", F.row_number().over(strongest)).where("place <= 3")
            .groupBy("date", "agency").agg(round_half_up(F.sum("power"), 6).alias("power_top3")))
    totals = artists.groupBy("date", "agency").agg(
        F.count(F.lit(1)).alias("artist_count"), round_half_up(F.sum("power"), 6).alias("power_total"))
    by_power = Window.partitionBy("date").orderBy(F.col("power_total").desc(), F.col("agency"))
    ranked = totals.join(top3, ["date", "agency"]).withColumn("rank", F.row_number().over(by_power).cast("int"))
    by_week = Window.partitionBy("agency").orderBy(F.unix_date("date")).rangeBetween(-7, -7)
    return ranked.select("date", "agency", "rank", (F.max("rank").over(by_week) - F.col("rank")).alias("rank_change"),
                         "artist_count", "power_total", "power_top3")
