"""Video selections: music-video filtering, velocity rankings, per-track best
videos, counter deltas and engagement rates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartwise.functions.numeric import round_half_up, safe_ratio
from chartwise.functions.text import clean, match_key
from chartwise.operators.identity import active_master, contained_titles
from chartwise.operators.upsert import video_upsert

# Title words that mark a video as not a music video (matched anywhere, any case,
# no word boundaries).
EXCLUDE_PATTERN = (r"(live|concert|tour|behind\s*the\s*scenes|making|interview|vlog|episode|ep\.?\s*\d|radio|"
                   r"podcast|reaction|highlights?|full\s*album|dance\s*practice|choreography\s*practice|scheduled|"
                   r"countdown|unboxing|fan\s*cam|직캠)")
# Title words that mark a music video.
MV_PATTERN = r"(m/?v|music\s*video|official\s*(mv|video|audio)?|뮤직\s*비디오|공식)"
MUSIC_CATEGORY = "10"
SELECTION_PRIORITY = ("hot_mv", "recent", "top_views")


def _ci(pattern: str) -> str:
    return "(?iu)" + pattern


def mv_title(title) -> Column:
    return F.coalesce(F.col(title).rlike(_ci(MV_PATTERN)), F.lit(False)) if isinstance(title, str) else \
        F.coalesce(title.rlike(_ci(MV_PATTERN)), F.lit(False))


def passes_mv_filter(title: Column, duration: Column, category: Column) -> Column:
    """Duration 1-600 s, no excluded word, and a music (or blank) category or an MV-like title."""
    excluded = F.coalesce(title.rlike(_ci(EXCLUDE_PATTERN)), F.lit(False))
    cat = clean(category)
    music = cat.isNull() | (cat == MUSIC_CATEGORY) | F.coalesce(title.rlike(_ci(MV_PATTERN)), F.lit(False))
    return F.coalesce(duration.between(1, 600), F.lit(False)) & ~excluded & music


def selection_order(c: str = "selection") -> Column:
    return (F.when(F.col(c) == SELECTION_PRIORITY[0], 0).when(F.col(c) == SELECTION_PRIORITY[1], 1)
            .when(F.col(c) == SELECTION_PRIORITY[2], 2).otherwise(3))


def video_snapshot(videos_raw: DataFrame, as_of: str) -> DataFrame:
    """Video rows of the newest date on or before ``as_of``, reduced as in the video
    upsert; NULL counters as 0.  The day is chosen before the reduction (its key
    includes the date), so only that day's rows are reduced."""
    raw = videos_raw.where(F.col("date") <= F.lit(as_of).cast("date"))
    latest = raw.agg(F.max("date").alias("date"))
    v = video_upsert(raw.join(F.broadcast(latest), "date", "left_semi"))
    return (v.withColumn("view_count", F.coalesce("view_count", F.lit(0)))
             .withColumn("like_count", F.coalesce("like_count", F.lit(0)))
             .withColumn("comment_count", F.coalesce("comment_count", F.lit(0))))


def top_k(df: DataFrame, order: list[Column], n: int) -> DataFrame:
    """The first ``n`` rows by ``order`` with ``rank`` 1..n.

    ``orderBy(...).limit(n)`` plans as a per-partition top-k merged on the driver side
    of the exchange (TakeOrderedAndProject), so no task ever sorts the whole input;
    the rank is numbered over those ``n`` rows only."""
    head = df.orderBy(*order).limit(n)
    return head.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def _one_per_video(df: DataFrame, order: list[Column]) -> DataFrame:
    w = Window.partitionBy("video_id").orderBy(*order)
    return df.withColumn("_n", F.row_number().over(w)).where("_n = 1").drop("_n")


def music_video_candidates(videos_raw: DataFrame, as_of: str) -> DataFrame:
    """Newest-snapshot videos that look like short music videos."""
    snap = _one_per_video(video_snapshot(videos_raw, as_of), [selection_order()])
    ok = passes_mv_filter(F.col("title"), F.col("duration_sec"), F.col("category_id"))
    return snap.where(ok).select("video_id", "artist_name", "title", "duration_sec", "category_id",
                                 mv_title("title").alias("mv_title"))


def hot_videos_per_channel(uploads: DataFrame, details: DataFrame, n: int = 10, depth: int = 50) -> DataFrame:
    """From each uploads list's newest ``depth`` videos passing the music-video filter,
    the ``n`` with the highest boosted view velocity (newer wins ties).  Titles are those
    of the details; a video without one is judged by an empty title."""
    u = uploads.where(F.col("position").between(1, depth)).select("playlist_id", "date", "position", "video_id")
    j = u.join(details, ["date", "video_id"])
    j = j.where(passes_mv_filter(F.col("title"), F.col("duration_sec"), F.col("category_id")))
    age = F.coalesce(F.greatest(F.datediff("date", "published_date"), F.lit(0)), F.lit(30))
    views = F.coalesce("view_count", F.lit(0))
    boost = (F.when(mv_title("title"), F.lit(1.35)).otherwise(F.lit(1.0))
             * F.when(F.col("category_id") == MUSIC_CATEGORY, F.lit(1.15)).otherwise(F.lit(1.0)))
    j = j.withColumn("age_days", age.cast("int")).withColumn(
        "velocity", views.cast("double") / (F.col("age_days") + F.lit(7)) * boost)
    w = Window.partitionBy("playlist_id", "date").orderBy(F.col("velocity").desc(),
                                                          F.col("published_date").desc_nulls_last(), F.col("video_id"))
    return (j.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= n)
            .select("playlist_id", "date", "rank", "video_id", "title", "view_count", "age_days", "velocity"))


def trending_videos(videos_raw: DataFrame, as_of: str, n: int = 80) -> DataFrame:
    """Views over age plus seven days, from the hot lists (or all rows if none)."""
    snap = video_snapshot(videos_raw, as_of)
    has_hot = snap.agg(F.max((F.col("selection") == "hot_mv").cast("int")).alias("_has_hot"))
    snap = snap.join(F.broadcast(has_hot), how="left").where(
        (F.col("_has_hot") == 0) | (F.col("selection") == "hot_mv")).drop("_has_hot")
    published = F.try_to_date(F.substring("published_at", 1, 10), "yyyy-MM-dd")
    age = F.coalesce(F.greatest(F.datediff("date", published), F.lit(0)), F.lit(14))
    snap = (snap.withColumn("age_days", age.cast("int"))
            .withColumn("hot_score", round_half_up(F.col("view_count") / (F.col("age_days") + F.lit(7)), 2))
            .withColumn("views_per_day", round_half_up(F.col("view_count") / (F.col("age_days") + F.lit(1)), 1)))
    best = _one_per_video(snap, [selection_order(), F.col("hot_score").desc()])
    order = [F.col("hot_score").desc(), F.col("view_count").desc(), F.col("video_id")]
    return (top_k(best, order, n)
            .select("rank", "video_id", "title", "artist_name", F.coalesce("agency", F.lit("OTHER")).alias("agency"),
                    "view_count", "like_count", "comment_count", "selection", "age_days", "hot_score",
                    "views_per_day"))


def most_viewed_videos(videos_raw: DataFrame, as_of: str, n: int = 200) -> DataFrame:
    """The most viewed distinct videos of the newest snapshot."""
    snap = video_snapshot(videos_raw, as_of)
    best = _one_per_video(snap, [F.col("view_count").desc(), selection_order()])
    return (top_k(best, [F.col("view_count").desc(), F.col("video_id")], n)
            .select("rank", "video_id", "title", "artist_name", F.coalesce("agency", F.lit("OTHER")).alias("agency"),
                    "view_count", "like_count", "comment_count", "selection"))


def track_best_video(videos_raw: DataFrame, track_master: DataFrame, as_of: str) -> DataFrame:
    """Per active master track, the best same-artist video whose title contains the
    track title, favouring official music videos."""
    snap = video_snapshot(videos_raw, as_of).withColumn("v_key", match_key("title"))
    m = active_master(track_master).select("track_id", "artist_name_en", "m_title_key")
    official = F.coalesce(F.col("title").contains("M/V") | F.col("title").contains("MV")
                          | F.col("title").contains("Official"), F.lit(False))
    penalty = (F.when(F.col("selection") == "hot_mv", 0).when(F.col("selection") == "top_views", 1_000_000)
               .when(F.col("selection") == "recent", 2_000_000).otherwise(3_000_000))
    score = (F.when(official, F.lit(10 ** 12)).otherwise(F.lit(0)).cast("bigint") + F.col("view_count")
             - penalty - F.coalesce("rank", F.lit(99)))
    # A title's best video is the same for every track, so only one video of each title is matched.
    videos = snap.groupBy(F.col("artist_name").alias("artist"), F.col("v_key").alias("whole")).agg(
        F.max(F.struct(score.cast("bigint").alias("score"), "video_id", "selection")).alias("b"))
    tracks = m.select("track_id", F.col("artist_name_en").alias("artist"), F.col("m_title_key").alias("part"))
    found = contained_titles(tracks.select("artist", "part"), videos.select("artist", "whole"), 3)
    titles = found.join(videos, ["artist", "whole"]).groupBy("artist", "part").agg(F.max("b").alias("b"))
    best = tracks.join(titles, ["artist", "part"])
    return best.select("track_id", F.col("b.video_id").alias("youtube_video_id"), F.col("b.score").alias("score"),
                       F.col("b.selection").alias("selection"))


def video_daily_counters(videos_raw: DataFrame) -> DataFrame:
    """One row per (date, video): each counter's greatest non-NULL value that day."""
    return video_upsert(videos_raw).groupBy("date", "video_id").agg(
        F.max("view_count").alias("view_count"), F.max("like_count").alias("like_count"),
        F.max("comment_count").alias("comment_count"))


def video_counter_deltas(videos_raw: DataFrame, offsets=(7, 28)) -> DataFrame:
    """Views, likes and comments against exactly 7 and 28 days earlier."""
    d = video_daily_counters(videos_raw)
    out = d
    for n in offsets:
        out = out.join(d.select("video_id", F.date_add("date", n).alias("date"),
                                F.col("view_count").alias(f"v{n}"), F.col("like_count").alias(f"l{n}"),
                                F.col("comment_count").alias(f"c{n}")), ["video_id", "date"], "left")
    cols = ["date", "video_id", "view_count"]
    cols += [(F.col("view_count") - F.col(f"v{n}")).alias(f"views_delta_{n}d") for n in offsets]
    cols += [(F.col("like_count") - F.col(f"l{n}")).alias(f"likes_delta_{n}d") for n in offsets]
    cols += [(F.col("comment_count") - F.col(f"c{n}")).alias(f"comments_delta_{n}d") for n in offsets]
    return out.select(*cols)


def video_engagement_rates(videos_raw: DataFrame) -> DataFrame:
    """Seven-day likes, comments and both over seven-day views."""
    d = video_counter_deltas(videos_raw, offsets=(7,))
    return d.select("date", "video_id",
                    safe_ratio("likes_delta_7d", "views_delta_7d").alias("like_rate_7d"),
                    safe_ratio("comments_delta_7d", "views_delta_7d").alias("comment_rate_7d"),
                    safe_ratio(F.col("likes_delta_7d") + F.col("comments_delta_7d"), "views_delta_7d")
                    .alias("engagement_rate_7d"))


WATCH_URL = "https://video.example-tube.test/watch?v="


def video_lists_from_landed(uploads: DataFrame, hot: DataFrame, details: DataFrame, channels: DataFrame,
                            roster: DataFrame, recent_n: int = 10) -> DataFrame:
    """The long daily video-selection fact built from landed responses: the newest
    uploads and the hot list per channel, with details left-joined."""
    recent = (uploads.where(F.col("position").between(1, recent_n))
              .select("playlist_id", "date", F.lit("recent").alias("selection"),
                      F.col("position").alias("rank"), "video_id"))
    hot_rows = hot.select("playlist_id", "date", F.lit("hot_mv").alias("selection"), "rank", "video_id")
    lists = recent.unionByName(hot_rows)
    chan = (channels.where(F.col("uploads_playlist_id").isNotNull())
            .groupBy(F.col("uploads_playlist_id").alias("playlist_id"))
            .agg(F.min("channel_id").alias("youtube_channel_id")))
    return with_artist_and_details(lists.join(chan, "playlist_id", "left"), details, roster)


def channel_top_views(searched: DataFrame, details: DataFrame, roster: DataFrame) -> DataFrame:
    """Per channel and day, its most viewed videos in the order of the search, with their details."""
    return with_artist_and_details(searched.withColumn("selection", F.lit("top_views")), details, roster)


def with_artist_and_details(lists: DataFrame, details: DataFrame, roster: DataFrame) -> DataFrame:
    """List entries of channels with the roster's artist and that day's video details; no entry is dropped."""
    ros = (roster.select(clean("youtube_channel_id").alias("youtube_channel_id"), clean("agency").alias("agency"),
                         clean("sub_agency").alias("sub_agency"), clean("artist_name_en").alias("artist_name"))
           .where(F.col("youtube_channel_id").isNotNull())
           .groupBy("youtube_channel_id")
           .agg(F.min_by(F.struct("agency", "sub_agency", "artist_name"),
                         F.struct(F.col("artist_name").isNull(), F.col("artist_name"))).alias("r")))
    j = lists.join(ros, "youtube_channel_id", "left").join(details, ["date", "video_id"], "left")
    return j.select("date", F.col("r.agency").alias("agency"), F.col("r.sub_agency").alias("sub_agency"),
                    F.col("r.artist_name").alias("artist_name"), "youtube_channel_id", "selection",
                    F.col("rank").cast("int").alias("rank"), "video_id", "title",
                    F.concat(F.lit(WATCH_URL), F.col("video_id")).alias("url"), "published_date", "view_count",
                    "like_count", "comment_count", "thumbnail_url", "duration_sec", "category_id")
