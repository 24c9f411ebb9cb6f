"""The monthly power report: how agencies did over a calendar month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartwise.functions.numeric import round_half_up
from chartwise.operators.metrics import closing_prices
from chartwise.operators.upsert import snapshot_upsert


def _month(day: str) -> Column:
    return F.trunc(day, "month").alias("month")


def _gain(counter: str) -> Column:
    """The month's last known value less its first; 0 without any."""
    known = F.when(F.col(counter).isNotNull(), F.col("date"))
    return F.coalesce(F.max_by(counter, known) - F.min_by(counter, known), F.lit(0))


def monthly_agency_report(weekly: DataFrame, points: DataFrame, snapshots_raw: DataFrame, prices_raw: DataFrame) -> DataFrame:
    """Per month and agency of the ``weekly`` power index: its mean power and rank, what its artists gained, their page views
    and chart points, and the change of its share price.

    Snapshots and chart points are summed per artist before they meet, so an agency's size doesn't matter.
    """
    zero = F.lit(0)
    artists = snapshot_upsert(snapshots_raw).groupBy(_month("date"), "agency", "artist_name").agg(
        _gain("youtube_subscribers").alias("subscribers"), _gain("youtube_total_views").alias("views"),
        F.sum(F.coalesce("wikipedia_pv_ja", zero) + F.coalesce("wikipedia_pv_en", zero)).alias("page_views"))
    charted = points.where("artist_name is not null").groupBy(_month("date"), "artist_name").agg(F.sum("points").alias("points"))
    gains = artists.join(charted, ["month", "artist_name"], "left").groupBy("month", "agency").agg(
        F.sum("subscribers").alias("subscribers_gain"), F.sum("views").alias("views_gain"), F.sum("page_views").alias("page_views"),
        F.coalesce(F.sum("points"), zero).alias("chart_points"))
    first, last = F.min_by("close", "trade_date"), F.max_by("close", "trade_date")
    prices = closing_prices(prices_raw).groupBy(_month("trade_date"), "agency").agg(
        F.when(first != 0, 100 * (last / first - 1)).alias("close_change_pct"))

    power = weekly.groupBy(_month("date"), "agency").agg(round_half_up(F.avg("power_total"), 6).alias("power_avg"))
    by_power = Window.partitionBy("month").orderBy(F.col("power_avg").desc(), "agency")
    month_before = Window.partitionBy("agency").orderBy(F.year("month") * 12 + F.month("month")).rangeBetween(-1, -1)
    ranked = power.withColumn("rank", F.row_number().over(by_power).cast("int"))
    ranked = ranked.withColumn("rank_change", F.max("rank").over(month_before) - F.col("rank"))
    return ranked.join(gains, ["month", "agency"], "left").join(prices, ["month", "agency"], "left").select(
        "month", "agency", "rank", "rank_change", "power_avg", "subscribers_gain", "views_gain", "page_views", "chart_points", "close_change_pct")
