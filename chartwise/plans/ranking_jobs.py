"""Ranking jobs: track momentum, video stats per track, TOP and HOT lists, the daily
ranking fact and its backfill, and the pool index."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartwise.operators import corrections, index, scoring
from chartwise.plans.common import points, resolution, resolve_as_of, resolve_range, tables, window_start
from chartwise.plans.index_store import update_index
from chartwise.session import output_folder

INDEX_N = 15
INDEX_KEEP_RANK = 17
AGENCY_INDEX_N = 5
AGENCY_INDEX_KEEP_RANK = 7


def track_momentum(spark: SparkSession, folder: str, as_of: str | None = None, days: int = 7) -> DataFrame:
    t = tables(spark, folder)
    d = resolve_as_of(t, as_of)
    since = window_start(d, days)
    m = scoring.track_momentum(points(t, since), resolution(t, since), d, d, days)
    return m.drop("as_of")


def track_video_stats(spark: SparkSession, folder: str, as_of: str | None = None) -> DataFrame:
    t = tables(spark, folder)
    return scoring.track_video_stats(spark, t.video_selections, t.track_master, resolve_as_of(t, as_of))


def top_songs(spark: SparkSession, folder: str, as_of: str | None = None, n: int = 20) -> DataFrame:
    """The flagship TOP list for one day."""
    t = tables(spark, folder)
    d = resolve_as_of(t, as_of)
    since = window_start(d)
    return scoring.top_songs_by_day(spark, points(t, since), resolution(t, since), t.track_master, t.video_selections,
                                    d, d, n).drop("as_of")


def hot_songs(spark: SparkSession, folder: str, as_of: str | None = None, n: int = 20) -> DataFrame:
    t = tables(spark, folder)
    d = resolve_as_of(t, as_of)
    since = window_start(d)
    return scoring.hot_songs_by_day(spark, points(t, since), resolution(t, since), t.track_master, t.video_selections,
                                    d, d, n).drop("as_of")


def song_rankings_daily(spark: SparkSession, folder: str, as_of: str | None = None, n: int = 20) -> DataFrame:
    t = tables(spark, folder)
    d = resolve_as_of(t, as_of)
    since = window_start(d)
    return scoring.song_rankings_by_day(spark, points(t, since), resolution(t, since), t.track_master,
                                        t.video_selections, d, d, n)


def song_rankings_history(spark: SparkSession, folder: str, start: str | None = None, end: str | None = None,
                          n: int = 20) -> DataFrame:
    t = tables(spark, folder)
    lo, hi = resolve_range(t, start, end)
    since = window_start(lo)
    return scoring.song_rankings_history(spark, points(t, since), resolution(t, since), t.track_master,
                                         t.video_selections, lo, hi, n)


def ranking_corrections(spark: SparkSession, folder: str, start: str | None = None, end: str | None = None,
                        n: int = 20) -> DataFrame:
    """Published TOP and HOT positions that no longer hold, as chart or video rows were loaded late or corrected."""
    t = tables(spark, folder)
    lo, hi = resolve_range(t, start, end)
    scored, resolved = points(t, window_start(lo)), resolution(t, window_start(lo))
    published = corrections.published_rankings(spark, t.feed_chart, t.daily_chart, t.weekly_chart, resolved, t.track_master, t.video_selections, lo, hi, n)
    days = scoring.active_days(scored, lo, hi)
    current = scoring.song_rankings_history(spark, scored, resolved, t.track_master, t.video_selections, lo, hi, n)
    return corrections.ranking_corrections(published.join(F.broadcast(days), "date", "left_semi"), current)


def latest_song_ranks(spark: SparkSession, folder: str, start: str | None = None, end: str | None = None,
                      n: int = 20) -> DataFrame:
    """The ranking fact's rows at its single newest date.

    The newest date of the backfill is the last day of the range with a scoring
    entry in its window; it is looked up as one scalar and only that day is ranked.
    """
    t = tables(spark, folder)
    lo, hi = resolve_range(t, start, end)
    latest = scoring.active_days(points(t, window_start(lo)), lo, hi).agg(F.max("date")).first()[0]
    if latest is None:
        return song_rankings_history(spark, folder, lo, hi, n).limit(0)
    d = str(latest)
    return song_rankings_daily(spark, folder, d, n)


def pool_members(spark: SparkSession, folder: str) -> DataFrame:
    return index.pool_members(tables(spark, folder).artist_roster)


def _other_pool(t):
    return index.pool_members_by_agency(t.artist_roster).where(F.col("pool") == index.POOL_AGENCY)


def pool_artist_momentum(spark: SparkSession, folder: str, as_of: str | None = None) -> DataFrame:
    t = tables(spark, folder)
    d = resolve_as_of(t, as_of)
    m = index.pool_momentum_by_day(points(t, window_start(d)), _other_pool(t), d, d)
    return m.select("artist_name", "chart_momentum_raw", "platforms_hit")


def pool_composite_score(spark: SparkSession, folder: str, as_of: str | None = None) -> DataFrame:
    t = tables(spark, folder)
    d = resolve_as_of(t, as_of)
    c = index.pool_composite_by_day(points(t, window_start(d)), _other_pool(t), t.artist_snapshots, d, d)
    return c.drop("pool", "as_of")


def _history(spark, folder, pools_filter, n, keep_rank, start=None, end=None):
    t = tables(spark, folder)
    lo, hi = resolve_range(t, start, end)
    pools = index.pool_members_by_agency(t.artist_roster)
    if pools_filter is not None:
        pools = pools.where(F.col("pool") == pools_filter)
    hist = index.index_history_by_pool(points(t, window_start(lo)), pools, t.artist_snapshots, lo, hi, n,
                                       keep_rank)
    return t, pools, lo, hi, hist


def index_history(spark: SparkSession, folder: str, start: str | None = None, end: str | None = None,
                  n: int = INDEX_N, keep_rank: int = INDEX_KEEP_RANK) -> DataFrame:
    """The pool index replayed over every day with hysteresis."""
    _, _, _, _, hist = _history(spark, folder, index.POOL_AGENCY, n, keep_rank, start, end)
    return hist.select(F.col("as_of").alias("date"), "index_rank", "artist_name", "rank", "score",
                       "platforms_hit", "kept")


def agency_index_history(spark: SparkSession, folder: str, start: str | None = None, end: str | None = None,
                         n: int = AGENCY_INDEX_N, keep_rank: int = AGENCY_INDEX_KEEP_RANK) -> DataFrame:
    """The hysteresis index of every agency's own pool, in one job."""
    _, _, _, _, hist = _history(spark, folder, None, n, keep_rank, start, end)
    return hist.select(F.col("pool").alias("agency"), F.col("as_of").alias("date"), "index_rank", "artist_name",
                       "rank", "score", "kept")


def index_change_log(spark: SparkSession, folder: str, start: str | None = None, end: str | None = None,
                     n: int = INDEX_N, keep_rank: int = INDEX_KEEP_RANK) -> DataFrame:
    _, pools, lo, hi, hist = _history(spark, folder, index.POOL_AGENCY, n, keep_rank, start, end)
    log = index.index_change_log(hist, pools, lo, hi)
    return log.select(F.col("as_of").alias("date"), "entered", "dropped", "changed", "pool_size")


def other_agency_index(spark: SparkSession, folder: str, as_of: str | None = None,
                       n: int = INDEX_N, keep_rank: int = INDEX_KEEP_RANK, store: str | None = None) -> DataFrame:
    """The daily index job: writes today's index and change log, and returns today's members with their scores.

    ``store`` is the folder where the runs keep both; today's index starts from the newest one there.  Without a folder the
    index is built from the first chart day in a new one."""
    t = tables(spark, folder)
    d = resolve_as_of(t, as_of)
    history, _ = update_index(t, store or output_folder(spark, "index"), d, index.POOL_AGENCY, n, keep_rank)
    return history.where(F.col("date") == F.lit(d).cast("date")).select(
        "index_rank", "artist_name", "sub_agency", "score", "chart_momentum_raw", "chart_momentum_norm",
        "youtube_subs_norm", "platforms_hit", "youtube_subscribers")
