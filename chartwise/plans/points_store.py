"""Rankings from stored day sums: a song's chart points are added up once a day, and every ranking sums seven such days.

The store's folder holds one small row for each song, chart label and day.  A run reads only the chart days that are new or got
late rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartwise.operators import identity, scoring
from chartwise.plans.common import points, window_start
from chartwise.plans.due_days import due_days
from chartwise.plans.warehouse import days_replaced


def update_day_sums(t, root: str, as_of: str) -> DataFrame:
    """Brings the stored sums of the storefront and genre charts up to ``as_of`` and returns all of them."""
    due = due_days([t.feed_chart, t.daily_chart], root, "day_sums_done", as_of)
    those = F.col("date").isin(due.days)
    charted = points(t.replaced(feed_chart=t.feed_chart.where(those), daily_chart=t.daily_chart.where(those)))
    sums = scoring.day_sums(charted.where(F.col("label") != scoring.WEEKLY_LABEL))
    stored = days_replaced(sums, due.days, f"{root}/day_sums", "label")
    due.done()
    return stored


def rankings_from_sums(t, sums: DataFrame, start: str, end: str, n: int = 20) -> DataFrame:
    """TOP and HOT rows of every day from ``start`` to ``end``, as the ranking of the raw charts gives them.

    The weekly chart, one short list a week, is read as it is: how long an edition counts depends on later ones.
    """
    no_rows = {name: getattr(t, name).where(F.lit(False)) for name in ("feed_chart", "daily_chart")}
    weekly = scoring.day_sums(points(t.replaced(**no_rows)))
    sums = sums.where(F.col("date").between(F.lit(window_start(start)).cast("date"), F.lit(end).cast("date"))).unionByName(weekly)
    pairs = identity.hashed_track_keys(sums.select("artist_name", "track_name").distinct())
    resolution = identity.resolve_tracks(pairs, identity.active_master(t.track_master))
    entries = scoring.entries_by_day(sums, start, end, scoring.TOP_DAYS)
    return scoring.ranking_rows(scoring.song_scores(t.spark, entries, resolution, t.track_master, t.video_selections, start, end), n)
