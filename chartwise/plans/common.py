"""Shared pieces of the jobs: the table accessor and the run calendar."""

from __future__ import annotations

import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartwise.operators import charts, identity
from chartwise.sources.tables import Tables


def calendar(t: Tables) -> tuple[str, str]:
    """(first, last) chart day present: the default run range and as-of day.

    One aggregate over the date columns of the two daily charts, returned as two strings.
    """
    dates = t.feed_chart.select("date").unionByName(t.daily_chart.select("date"))
    row = dates.agg(F.min("date").alias("lo"), F.max("date").alias("hi")).first()
    return str(row["lo"]), str(row["hi"])


def resolve_as_of(t: Tables, as_of: str | None) -> str:
    return as_of if as_of else calendar(t)[1]


def resolve_range(t: Tables, start: str | None, end: str | None) -> tuple[str, str]:
    if start and end:
        return start, end
    lo, hi = calendar(t)
    return start or lo, end or hi


def collection_range(t: Tables, start: str | None, end: str | None) -> tuple[str, str]:
    """The default range of collection reports: every day on which any dataset has rows,
    so that a day whose charts all failed is still reported."""
    if start and end:
        return start, end
    dates = reduce(DataFrame.unionAll, (getattr(t, name).select("date") for name in (
        "feed_chart", "daily_chart", "artist_snapshots", "video_selections", "share_prices")))
    row = dates.agg(F.min("date").alias("lo"), F.max("date").alias("hi")).first()
    return start or str(row["lo"]), end or str(row["hi"])


def window_start(start: str, span: int = 7) -> str:
    """First chart day a look-back of ``span`` days ending on ``start`` can read."""
    return str(datetime.date.fromisoformat(start) - datetime.timedelta(days=span - 1))


# Storefronts whose charts feed the song and pool scores.
SCORING_STOREFRONTS = ("jp", "kr")


def points(t: Tables, since: str | None = None, storefronts: tuple[str, ...] | None = SCORING_STOREFRONTS):
    """Ranked current entries with their rank points: the scoring storefronts (all
    when ``storefronts`` is None), the genre charts and the weekly chart, with
    storefront and genre-chart days from ``since`` on when given."""
    return charts.rank_points(charts.chart_entries(t.feed_chart, t.daily_chart, t.weekly_chart, since,
                                                   storefronts))


def resolution(t: Tables, since: str | None = None):
    return identity.chart_track_resolution(t.feed_chart, t.daily_chart, t.weekly_chart, t.track_master, since)


def tables(spark: SparkSession, folder: str | Tables) -> Tables:
    """The input tables of a folder; tables that an earlier step prepared are used as they are."""
    return folder if isinstance(folder, Tables) else Tables(spark, folder)
