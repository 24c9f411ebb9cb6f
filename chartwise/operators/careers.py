"""A song's career on a chart: debut, peak, and how long it stayed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CHART = ["platform", "chart_id"]
SONG = [*CHART, "external_track_id"]


def chart_careers(entries: DataFrame) -> DataFrame:
    """One row per song (by its external ID) and chart, over all of ``entries``.

    Only days on which the chart has ranked entries count as editions, so a day without a chart doesn't break a run.  A
    chart's editions are numbered and a song's runs are its stretches of consecutive numbers.  The entries are shuffled
    once, by chart: a chart lists some hundred songs a day, and every later step stays within it.
    """
    platform = F.when(F.startswith("label", F.lit("apple_")), "apple").otherwise(F.col("label"))
    listed = entries.where("rank is not null and date is not null").select(
        platform.alias("platform"), "chart_id", "date", "rank", "external_track_id", "track_name")
    chart = Window.partitionBy(*CHART)
    numbered = listed.select("*", F.dense_rank().over(chart.orderBy("date")).alias("edition"), F.max("date").over(chart).alias("newest"))
    best_name = F.min_by("track_name", F.struct("rank", F.col("track_name").isNull().alias("blank"), "track_name"))
    songs = numbered.where("external_track_id is not null").groupBy(*SONG, "date", "edition", "newest").agg(
        best_name.alias("track_name"), F.min("rank").alias("rank"))

    song = Window.partitionBy(*SONG)
    run = F.col("edition") - F.row_number().over(song.orderBy("edition"))
    runs = songs.select("*", run.alias("run"), F.min("rank").over(song).alias("peak")).groupBy(*SONG, "run").agg(
        F.count(F.lit(1)).alias("length"), F.count_if(F.col("rank") == F.col("peak")).alias("at_peak"),
        F.min(F.struct("date", "rank")).alias("debut"), F.min(F.struct("rank", "date")).alias("peak"),
        F.max(F.struct("date", "track_name")).alias("latest"), F.max("newest").alias("newest"))
    careers = runs.groupBy(*SONG).agg(
        F.min("debut").alias("debut"), F.min("peak").alias("peak"), F.max("latest").alias("latest"), F.max("newest").alias("newest"),
        F.sum("length").alias("editions"), F.sum("at_peak").alias("at_peak"), F.count(F.lit(1)).alias("runs"), F.max("length").alias("longest"))
    return careers.select(
        *SONG, F.col("latest.track_name").alias("track_name"), F.col("debut.date").alias("debut_date"), F.col("debut.rank").alias("debut_rank"),
        F.col("peak.rank").alias("peak_rank"), F.col("peak.date").alias("peak_date"), F.col("editions").cast("int").alias("editions"),
        F.col("at_peak").cast("int").alias("editions_at_peak"), F.col("runs").cast("int").alias("runs"),
        F.col("longest").cast("int").alias("longest_run"), F.col("latest.date").alias("last_date"),
        (F.col("latest.date") == F.col("newest")).alias("on_chart"))
