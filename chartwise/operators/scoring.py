"""Chart momentum and the TOP and HOT song rankings.

Everything works on a range of as-of days at once.  Each chart entry is expanded
to the as-of days whose windows contain it, tagged with the windows it counts in
(TOP: seven days; HOT: the three days up to ``d`` and the three before), and one
aggregation per (as_of, track) computes every sum with conditional sums.  Weekly
editions count on every day until two newer editions exist.  A one-day ranking
and a two-month backfill are therefore the same plan, with no loop of jobs and no
join against the calendar.

Normalisation bounds are per as-of day over that day's candidate tracks, so the
window partitions are bounded by the track catalogue, not by the event volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartwise.functions.numeric import round_half_up
from chartwise.functions.text import match_key
from chartwise.operators.identity import active_master, contained_titles
from chartwise.operators.upsert import video_upsert
from chartwise.session import saved_once

SCORING_WINDOW_LABELS = ("apple_jp", "apple_kr", "line")
WEEKLY_LABEL = "spaceshower"
TOP_DAYS = 7
HOT_DAYS = 3


def as_of_days(spark: SparkSession, start: str, end: str) -> DataFrame:
    """One row per calendar day from ``start`` to ``end`` (column ``as_of``)."""
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"))).alias("as_of"))


def _d(x: str) -> Column:
    return F.lit(x).cast("date")


def entries_by_day(points: DataFrame, start: str, end: str, span: int, named: bool = True) -> DataFrame:
    """Scoring entries expanded to the as-of days they count for.

    A storefront jp/kr or genre-chart entry dated ``e`` counts for as-of days
    ``e .. e + span - 1`` (column ``age = as_of - e``); a weekly entry counts from
    its edition day until two newer editions exist (``age`` NULL).  Only days in
    ``[start, end]`` are generated.  Entries need a canonical artist and a title,
    unless ``named`` is false.
    """
    base = points.where(F.col("artist_name").isNotNull() & F.col("track_name").isNotNull()) if named else points
    windowed = F.col("label").isin(*SCORING_WINDOW_LABELS)
    weekly = F.col("label") == WEEKLY_LABEL
    lo_date = F.date_sub(_d(start), span - 1)
    base = base.where((windowed & F.col("date").between(lo_date, _d(end)))
                      | (weekly & (F.col("date") <= _d(end))
                         & (F.coalesce(F.col("edition_superseded"), _d("9999-12-31")) > _d(start))))
    first = F.greatest(F.col("date"), _d(start))
    last = F.when(windowed, F.least(F.date_add("date", span - 1), _d(end))).otherwise(
        F.least(F.coalesce(F.date_sub("edition_superseded", 1), _d(end)), _d(end)))
    out = base.withColumn("as_of", F.explode(F.sequence(first, last)))
    return out.withColumn("age", F.when(windowed, F.datediff("as_of", "date")))


def with_moves(entries: DataFrame) -> DataFrame:
    """Adds ``new_entries`` and ``moves_up``: what a row of a genre chart adds to a song's bonuses."""
    is_daily = F.col("label") == "line"
    return entries.withColumns({
        "new_entries": (is_daily & F.coalesce(F.col("is_new"), F.lit(False))).cast("bigint"),
        "moves_up": F.when(is_daily & (F.col("rank_variation") > 0), F.col("rank_variation")).otherwise(0).cast("bigint")})


def day_sums(points: DataFrame) -> DataFrame:
    """Points, new entries and upward moves of every named song for each chart day and label: all that scores need of the charts."""
    named = points.where(F.col("artist_name").isNotNull() & F.col("track_name").isNotNull())
    return with_moves(named).groupBy("label", "date", "edition_superseded", "artist_name", "track_name").agg(
        *(F.sum(c).cast("bigint").alias(c) for c in ("points", "new_entries", "moves_up")))


def resolve_entries(entries: DataFrame, resolution: DataFrame) -> DataFrame:
    return entries.join(resolution.select("artist_name", "track_name", "track_id"), ["artist_name", "track_name"],
                        "left")


def _sorted_labels(cond: Column) -> Column:
    return F.sort_array(F.collect_set(F.when(cond, F.col("label"))))


def momentum_by_day(entries: DataFrame, days: int, shift: int = 0) -> DataFrame:
    """Per (as_of, track_id): points over the window ``as_of - shift - days + 1 ..
    as_of - shift`` (weekly editions always count), labels, new entries and summed
    upward rank moves of genre-chart entries."""
    inside = F.col("age").isNull() | F.col("age").between(shift, shift + days - 1)
    is_daily = F.col("label") == "line"
    return entries.where(inside).groupBy("as_of", "track_id").agg(
        F.sum("points").cast("bigint").alias("chart_points"),
        F.sort_array(F.collect_set("label")).alias("platforms"),
        F.count_distinct("label").cast("int").alias("platforms_hit"),
        F.count_if(is_daily & F.coalesce(F.col("is_new"), F.lit(False))).cast("int").alias("is_new_hits"),
        F.coalesce(F.sum(F.when(is_daily & (F.col("rank_variation") > 0), F.col("rank_variation"))),
                   F.lit(0)).cast("bigint").alias("rank_up"),
    )


def track_momentum(points: DataFrame, resolution: DataFrame, start: str, end: str, days: int = TOP_DAYS,
                   shift: int = 0) -> DataFrame:
    entries = resolve_entries(entries_by_day(points, start, end, days + shift), resolution)
    return momentum_by_day(entries, days, shift)


# ---------------------------------------------------------------- videos per track

def assign_videos(videos: DataFrame, master: DataFrame) -> DataFrame:
    """Assign snapshot videos to master tracks: by stored video ID, else to the first
    track (master order) of the same artist whose non-empty title key is contained
    in the video title's key.  Unassigned videos are dropped.

    Both rules are equi-joins (video ID; titles found through their character runs), so an
    artist with very many videos and tracks needs no comparison of all of them."""
    m = master.select("track_id", "agency", "artist_name_en", "track_name", "youtube_video_id", "m_title_key")
    v = videos.select("date", "video_id", "artist_name", match_key("title").alias("v_title_key")).distinct()

    def order(rule: int) -> Column:
        return F.struct(F.lit(rule).alias("rule"), "agency", "artist_name_en", "track_name", "track_id").alias("o")

    by_id = v.join(m, F.col("video_id") == F.col("youtube_video_id")).select("date", "video_id", order(0))
    titles = m.where("artist_name_en is not null").groupBy(F.col("artist_name_en").alias("artist"), F.col("m_title_key").alias("part")).agg(
        F.min(order(1)).alias("o"))
    found = contained_titles(titles.select("artist", "part"), v.select(F.col("artist_name").alias("artist"), F.col("v_title_key").alias("whole")), 1)
    found = found.join(titles, ["artist", "part"]).groupBy(F.col("artist").alias("artist_name"), F.col("whole").alias("v_title_key")).agg(
        F.min("o").alias("o"))
    by_title = v.join(found, ["artist_name", "v_title_key"]).select("date", "video_id", "o")
    best = by_id.unionByName(by_title).groupBy("date", "video_id").agg(F.min("o").alias("o"))
    return best.select("date", "video_id", F.col("o.track_id").alias("track_id"))


def video_stats_by_snapshot(videos_raw: DataFrame, master: DataFrame, snaps: DataFrame) -> DataFrame:
    """Per (snapshot date, track): the most viewed assigned video (ties: smaller ID).

    Only the snapshot dates in ``snaps`` (column ``snap``) are read and reduced; the
    date filter comes before the upsert, whose key includes the date.  NULL counters
    count as 0, each on its own."""
    wanted = F.broadcast(snaps.select(F.col("snap").alias("date")).distinct())
    vids = video_upsert(videos_raw.join(wanted, "date", "left_semi")).select(
        "date", "video_id", "artist_name", "title",
        F.coalesce("view_count", F.lit(0)).alias("views"), F.coalesce("like_count", F.lit(0)).alias("likes"),
        F.coalesce("comment_count", F.lit(0)).alias("comments"))
    assigned = vids.join(assign_videos(vids, master), ["date", "video_id"])
    best = assigned.groupBy("date", "track_id").agg(
        F.min_by(F.struct("video_id", "views", "likes", "comments"),
                 F.struct(-F.col("views"), F.col("video_id"), -F.col("likes"), -F.col("comments"))).alias("b"))
    return best.select(F.col("date").alias("snap"), "track_id", F.col("b.video_id").alias("youtube_video_id"),
                       F.col("b.views").alias("youtube_views"), F.col("b.likes").alias("youtube_likes"),
                       F.col("b.comments").alias("youtube_comments"))


def snapshot_for_day(spark: SparkSession, videos_raw: DataFrame, start: str, end: str) -> DataFrame:
    """For each as-of day, the newest video snapshot date on or before it (both sides
    are calendars: one row per day)."""
    snaps = videos_raw.where(F.col("date") <= _d(end)).select(F.col("date").alias("snap")).distinct()
    return (as_of_days(spark, start, end).join(F.broadcast(snaps), F.col("snap") <= F.col("as_of"))
            .groupBy("as_of").agg(F.max("snap").alias("snap")))


def track_video_stats_by_day(spark, videos_raw, track_master, start, end) -> DataFrame:
    """Per (as_of, track_id): stats of the newest video snapshot on or before as_of."""
    snaps = snapshot_for_day(spark, videos_raw, start, end)
    stats = video_stats_by_snapshot(videos_raw, active_master(track_master), snaps)
    return snaps.join(stats, "snap").drop("snap")


def track_video_stats(spark, videos_raw, track_master, as_of) -> DataFrame:
    return track_video_stats_by_day(spark, videos_raw, track_master, as_of, as_of).drop("as_of")


# ---------------------------------------------------------------- rankings

def _mm(value: Column, lo: Column, hi: Column) -> Column:
    spread = hi - lo
    return F.when(spread.isNull() | (spread == 0) | value.isNull(), F.lit(0.0)).otherwise(
        (value - lo).cast("double") / spread.cast("double"))


def song_scores_by_day(spark, points, resolution, track_master, videos_raw, start, end) -> DataFrame:
    """TOP and HOT scores for every candidate track on every as-of day, in one frame."""
    return song_scores(spark, entries_by_day(points, start, end, TOP_DAYS), resolution, track_master, videos_raw, start, end)


def song_scores(spark, entries, resolution, track_master, videos_raw, start, end) -> DataFrame:
    """Scores from ``entries`` that are already dealt to the as-of days they count for: chart rows or their ``day_sums``.

    One expansion of the entries over seven days feeds one aggregation with
    conditional sums: TOP points (seven days), HOT recent (last three days) and
    HOT previous (the three before), with weekly editions in all three.

    Only tracks with points or a video become rows.  The other master tracks could
    never be listed; they count as one fact per day, that some track has no points.

    The narrow frame of raw scores is written once: the bounds of each day and the scores
    themselves both read it.
    """
    master = active_master(track_master)
    entries = resolve_entries(entries if "moves_up" in entries.columns else with_moves(entries), resolution)
    recent = F.col("age").isNull() | (F.col("age") < HOT_DAYS)
    prev = F.col("age").isNull() | F.col("age").between(HOT_DAYS, 2 * HOT_DAYS - 1)
    agg = entries.groupBy("as_of", "track_id").agg(
        F.sum("points").cast("bigint").alias("chart_points"),
        F.sort_array(F.collect_set("label")).alias("platforms"),
        F.sum(F.when(recent, F.col("points"))).cast("bigint").alias("recent_points"),
        F.sum(F.when(prev, F.col("points"))).cast("bigint").alias("prev_points"),
        _sorted_labels(recent).alias("recent_platforms"),
        F.coalesce(F.sum(F.when(recent, F.col("new_entries"))), F.lit(0)).cast("int").alias("is_new_hits"),
        F.coalesce(F.sum(F.when(recent, F.col("moves_up"))), F.lit(0)).cast("bigint").alias("rank_up"),
    )
    names = master.select("track_id", "artist_name_en", "track_name", "agency", "sub_agency", F.lit(1).alias("in_master"))
    n_master = master.agg(F.count_distinct("track_id").alias("n_master"))
    cands = (agg.join(track_video_stats_by_day(spark, videos_raw, track_master, start, end), ["as_of", "track_id"],
                      "full")
             .join(names, "track_id", "left"))
    empty = F.array().cast("array<string>")
    chart_points = F.coalesce("chart_points", F.lit(0))
    has_views = F.coalesce(F.col("youtube_views") > 0, F.lit(False))
    log_views = F.when(has_views, F.log1p("youtube_views"))
    in_hot = F.col("recent_points").isNotNull() | F.col("prev_points").isNotNull()
    recent_pts = F.coalesce("recent_points", F.lit(0))
    delta = recent_pts - F.coalesce("prev_points", F.lit(0))
    raw = delta + F.lit(20) * F.coalesce("is_new_hits", F.lit(0)) + F.least(F.coalesce("rank_up", F.lit(0)), F.lit(50))
    has_video = F.col("youtube_video_id").isNotNull()
    views_term = F.when(F.col("youtube_views") == 0, F.lit(1)).otherwise(F.col("youtube_views"))
    eng = F.when(has_video, F.log1p(F.col("youtube_likes") + F.lit(2) * F.col("youtube_comments"))
                 + F.lit(0.1) * F.log1p(views_term))
    s = cands.select(
        "as_of", "track_id", "artist_name_en", "track_name", "agency", "sub_agency", "youtube_video_id",
        "youtube_views", "youtube_likes", "youtube_comments", "in_master",
        chart_points.alias("chart_points"), has_views.alias("has_views"), log_views.alias("log_views"),
        F.coalesce("platforms", empty).alias("platforms"), F.coalesce("recent_platforms", empty).alias("recent_platforms"),
        in_hot.alias("in_hot"), recent_pts.alias("chart_recent"), delta.alias("chart_delta"),
        F.coalesce("prev_points", F.lit(0)).alias("chart_prev"), F.coalesce("is_new_hits", F.lit(0)).alias("is_new_hits"),
        raw.alias("raw"), eng.alias("eng"), has_video.alias("has_video"))
    s = saved_once(s, "song-scores")
    hot_raw = F.when(F.col("in_hot"), F.col("raw"))
    hot_eng = F.when(F.col("in_hot"), F.col("eng"))
    bounds = s.groupBy("as_of").agg(
        F.min("chart_points").alias("c_lo"), F.max("chart_points").alias("c_hi"),
        F.min("log_views").alias("y_lo"), F.max("log_views").alias("y_hi"),
        F.max(F.col("has_views").cast("int")).alias("any_views"),
        F.min(hot_raw).alias("r_lo"), F.max(hot_raw).alias("r_hi"),
        F.min(hot_eng).alias("e_lo"), F.max(hot_eng).alias("e_hi"),
        F.max(F.when(F.col("in_hot"), F.col("has_video").cast("int"))).alias("any_video"),
        F.count_distinct(F.when(F.col("in_master") == 1, F.col("track_id"))).alias("n_seen"))
    bounds = bounds.join(F.broadcast(n_master)).withColumn(
        "c_lo", F.when(F.col("n_seen") < F.col("n_master"), F.least("c_lo", F.lit(0))).otherwise(F.col("c_lo")))
    s = s.drop("in_master").join(F.broadcast(bounds.drop("n_seen", "n_master")), "as_of")
    c = _mm(F.col("chart_points"), F.col("c_lo"), F.col("c_hi"))
    y = F.when(F.col("has_views"), _mm(F.col("log_views"), F.col("y_lo"), F.col("y_hi"))).otherwise(F.lit(0.0))
    r = _mm(F.col("raw"), F.col("r_lo"), F.col("r_hi"))
    e = F.when(F.col("has_video"), _mm(F.col("eng"), F.col("e_lo"), F.col("e_hi"))).otherwise(F.lit(0.0))
    any_views = F.col("any_views") == 1
    s = s.select("*", c.alias("c"), y.alias("y"), r.alias("r"), e.alias("e"))
    return s.select(
        "*",
        F.when(any_views, round_half_up(F.lit(0.7) * F.col("c") + F.lit(0.3) * F.col("y"), 6))
         .otherwise(round_half_up(F.col("c"), 6)).alias("top_score"),
        F.when(F.col("any_video") == 1, round_half_up(F.lit(0.7) * F.col("r") + F.lit(0.3) * F.col("e"), 6))
         .otherwise(round_half_up(F.col("r"), 6)).alias("hot_score"),
        (~((F.col("chart_points") <= 0) & (F.col("y") <= 0))).alias("top_ok"),
        (F.col("in_hot") & ~((F.col("chart_recent") <= 0) & (F.col("chart_delta") <= 0) & (F.col("e") <= 0)))
        .alias("hot_ok"),
    )


def _ranked(scores: DataFrame, ok: str, order: list[Column], n: int) -> DataFrame:
    w = Window.partitionBy("as_of").orderBy(*order)
    eligible = scores.where(F.col(ok))
    return eligible.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= n)


def _top_order() -> list[Column]:
    return [F.col("top_score").desc(), F.col("chart_points").desc(), F.col("artist_name_en").asc_nulls_first(),
            F.col("track_name").asc_nulls_first(), F.col("track_id").asc()]


def _hot_order() -> list[Column]:
    return [F.col("hot_score").desc(), F.col("chart_delta").desc(), F.col("artist_name_en").asc_nulls_first(),
            F.col("track_name").asc_nulls_first(), F.col("track_id").asc()]


TOP_COLUMNS = ["rank", "track_id", "artist_name_en", "track_name", "agency", "sub_agency", "score", "chart_points",
               "chart_norm", "youtube_views", "youtube_norm", "platforms_hit", "platforms", "youtube_video_id"]
HOT_COLUMNS = ["rank", "track_id", "artist_name_en", "track_name", "agency", "sub_agency", "score", "chart_delta",
               "chart_recent", "chart_prev", "is_new_hits", "youtube_views", "youtube_likes", "youtube_comments",
               "platforms_hit", "platforms", "youtube_video_id"]


def top_rows(scores: DataFrame, n: int) -> DataFrame:
    t = _ranked(scores, "top_ok", _top_order(), n)
    return t.select(
        "as_of", "rank", "track_id", "artist_name_en", "track_name", "agency", "sub_agency",
        F.col("top_score").alias("score"), round_half_up("chart_points", 1).alias("chart_points"),
        round_half_up("c", 4).alias("chart_norm"), "youtube_views",
        F.when(F.col("any_views") == 1, round_half_up("y", 4)).alias("youtube_norm"),
        F.size("platforms").cast("int").alias("platforms_hit"), F.array_join("platforms", "|").alias("platforms"),
        "youtube_video_id")


def hot_rows(scores: DataFrame, n: int) -> DataFrame:
    h = _ranked(scores, "hot_ok", _hot_order(), n)
    return h.select(
        "as_of", "rank", "track_id", "artist_name_en", "track_name", "agency", "sub_agency",
        F.col("hot_score").alias("score"), F.col("chart_delta").cast("double").alias("chart_delta"),
        F.col("chart_recent").cast("double").alias("chart_recent"),
        F.col("chart_prev").cast("double").alias("chart_prev"), F.col("is_new_hits").cast("int").alias("is_new_hits"),
        "youtube_views", "youtube_likes", "youtube_comments",
        F.size("recent_platforms").cast("int").alias("platforms_hit"),
        F.array_join("recent_platforms", "|").alias("platforms"), "youtube_video_id")


def top_songs_by_day(spark, points, resolution, track_master, videos_raw, start, end, n=20) -> DataFrame:
    """TOP lists per as-of day: 70% normalised chart points, 30% normalised log views."""
    return top_rows(song_scores_by_day(spark, points, resolution, track_master, videos_raw, start, end), n)


def hot_songs_by_day(spark, points, resolution, track_master, videos_raw, start, end, n=20) -> DataFrame:
    """HOT lists per as-of day: 70% normalised three-day gain with bonuses, 30%
    normalised video engagement."""
    return hot_rows(song_scores_by_day(spark, points, resolution, track_master, videos_raw, start, end), n)


RANKING_COLUMNS = ["date", "rank_type", "rank", "track_id", "artist_name_en", "track_name", "agency", "sub_agency",
                   "score", "chart_points", "chart_delta", "youtube_views", "platforms", "youtube_video_id"]


def song_rankings_by_day(spark, points, resolution, track_master, videos_raw, start, end, n=20) -> DataFrame:
    """The long ranking fact: TOP and HOT rows per day, tagged by ``rank_type``."""
    return ranking_rows(song_scores_by_day(spark, points, resolution, track_master, videos_raw, start, end), n)


def ranking_rows(s: DataFrame, n: int) -> DataFrame:
    """TOP and HOT rows of the score frame ``s``; each list is cut to its first ``n`` rows while it is ranked."""
    none = F.lit(None).cast("double")

    def listed(rows: DataFrame, rank_type: str, chart_points: Column, chart_delta: Column) -> DataFrame:
        return rows.select(
            F.col("as_of").alias("date"), F.lit(rank_type).alias("rank_type"), "rank", "track_id", "artist_name_en", "track_name",
            "agency", "sub_agency", "score", chart_points.alias("chart_points"), chart_delta.alias("chart_delta"), "youtube_views",
            "platforms", "youtube_video_id")

    return listed(top_rows(s, n), "top", F.col("chart_points"), none).unionByName(
        listed(hot_rows(s, n), "hot", none, F.col("chart_delta")))


def active_days(points: DataFrame, start: str, end: str, days: int = TOP_DAYS) -> DataFrame:
    """Days of ``[start, end]`` with at least one scoring entry dated in the
    ``days``-day window ending on them (column ``date``)."""
    base = points.where(F.col("artist_name").isNotNull() & F.col("track_name").isNotNull()
                        & F.col("label").isin(*SCORING_WINDOW_LABELS, WEEKLY_LABEL)
                        & F.col("date").between(F.date_sub(_d(start), days - 1), _d(end)))
    first = F.greatest(F.col("date"), _d(start))
    last = F.least(F.date_add("date", days - 1), _d(end))
    return base.select(F.explode(F.sequence(first, last)).alias("date")).distinct()


def song_rankings_history(spark, points, resolution, track_master, videos_raw, start, end, n=20) -> DataFrame:
    """Rankings for every day of the range with at least one scoring entry in its
    seven-day window; each day sees only data available on it."""
    ranks = song_rankings_by_day(spark, points, resolution, track_master, videos_raw, start, end, n)
    return ranks.join(F.broadcast(active_days(points, start, end)), "date", "left_semi")
