"""Chart entries of the three chart kinds as one long fact, rank points and shares.

``chart_entries`` is the shared shape every scoring operator reads:

    label, chart_id, date, rank, size, points, track_name, artist_name,
    external_track_id, external_artist_id, is_new, rank_variation, ...

Feed charts are per (date, country) with label ``apple_<country>``, genre charts per
(chart_id, date) with label ``line`` and the weekly broadcast per edition with label
``spaceshower``.  A chart's size counts every current entry, unranked ones included.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartwise.functions.numeric import minmax_normalize, round_half_up
from chartwise.functions.text import clean, parse_int, parse_slash_or_dash_date
from chartwise.operators.upsert import DAILY_LIST, FEED_COLUMNS, FEED_LIST, daily_chart_upsert, feed_order, feed_typed, latest_per_key

# A weekly edition counts for as-of days until this many newer editions exist.
WEEKLY_EDITIONS = 2

# Share bucket names for chart rows whose artist has no agency.
UNMATCHED_BUCKET = "(未登録)"
UNMATCHED_KPOP_BUCKET = "(未登録K-pop)"


def feed_current(feed_raw: DataFrame) -> DataFrame:
    """Current storefront entries in one pass: per (date, country, rank) the upsert
    winner, plus each distinct unranked row once (its load time ignored).

    Unranked rows are grouped by their whole content, so one aggregation over one
    scan yields both parts."""
    typed = feed_typed(feed_raw).where(F.col("date").isNotNull() & F.col("country").isNotNull())
    content = [c for c in FEED_COLUMNS if c not in ("date", "country", "rank", "loaded_at")]
    typed = typed.withColumn("_unranked", F.when(F.col("rank").isNull(), F.struct(*content)))
    current = latest_per_key(typed, ["date", "country", "rank", "_unranked"], feed_order(), FEED_LIST)
    return current.withColumn("loaded_at", F.when(F.col("rank").isNotNull(), F.col("loaded_at"))) \
                  .select(*FEED_COLUMNS)


def weekly_current(weekly_raw: DataFrame) -> DataFrame:
    """Weekly editions: exact repeats once, chart_date and rank parsed from text."""
    return weekly_raw.distinct().select(
        parse_slash_or_dash_date("chart_date").alias("chart_date"),
        parse_int("rank").alias("rank"),
        clean("track_name").alias("track_name"),
        clean("artist_name_local").alias("artist_name_local"),
        clean("spaceshower_artist_id").alias("spaceshower_artist_id"),
        clean("spaceshower_song_id").alias("spaceshower_song_id"),
        clean("agency").alias("agency"),
        clean("sub_agency").alias("sub_agency"),
        clean("artist_name_master").alias("artist_name_master"),
        clean("match_status").alias("match_status"),
        clean("source_entry_url").alias("source_entry_url"),
    ).where(F.col("chart_date").isNotNull())


def sized(current: DataFrame, chart: list[str]) -> DataFrame:
    """Add ``size``: all current entries of the same chart.

    A chart is one ranked list (at most a few hundred entries whatever the data
    volume), so a window over the chart's key is bounded and avoids a self-join."""
    return current.withColumn("size", F.count(F.lit(1)).over(Window.partitionBy(*chart)).cast("int"))


ENTRY_COLUMNS = [
    "label", "chart_id", "date", "rank", "track_name", "artist_name", "artist_name_local",
    "external_track_id", "external_artist_id", "is_new", "rank_variation", "agency", "is_kpop_genre",
    "edition_superseded", "size",
]


def of_storefronts(feed_raw: DataFrame, storefronts: tuple[str, ...]) -> DataFrame:
    """The raw rows of some storefronts.  Looking for a name is much cheaper than trimming, and leaves few rows to trim."""
    named = reduce(Column.__or__, [F.col("country").contains(name) for name in storefronts])
    return feed_raw.where(named).where(clean("country").isin(*storefronts))


def chart_entries(feed_raw: DataFrame, daily_raw: DataFrame, weekly_raw: DataFrame,
                  since: str | None = None, storefronts: tuple[str, ...] | None = None) -> DataFrame:
    """All current entries of all charts in one shape, unranked rows included.

    Weekly rows carry ``edition_superseded``: the date of the second newer edition,
    from which on the edition is no longer among the two newest (NULL while it is).
    The edition calendar is one row per broadcast week.  ``size`` counts the chart's
    entries where the upsert has brought them together.  ``since`` keeps only
    storefront and genre-chart rows from that day on (their keys include the day,
    so the result for those days is unchanged); it prunes the scans.  ``storefronts``
    keeps only those countries' storefront charts (a chart's size depends only on
    its own country, so their entries are unchanged).
    """
    if storefronts:
        feed_raw = of_storefronts(feed_raw, storefronts)
    if since:
        feed_raw = feed_raw.where(F.col("date") >= F.lit(since).cast("date"))
        daily_raw = daily_raw.where(F.col("date") >= F.lit(since).cast("date"))
    feed = sized(feed_current(feed_raw), FEED_LIST).select(
        F.concat(F.lit("apple_"), F.col("country")).alias("label"), F.col("country").alias("chart_id"),
        "date", "rank", "track_name", F.col("artist_name_master").alias("artist_name"), "artist_name_local",
        F.col("apple_track_id").alias("external_track_id"), F.col("apple_artist_id").alias("external_artist_id"),
        F.lit(None).cast("boolean").alias("is_new"), F.lit(None).cast("int").alias("rank_variation"),
        "agency", "is_kpop_genre", "size",
    )
    daily = sized(daily_chart_upsert(daily_raw), DAILY_LIST).select(
        F.lit("line").alias("label"), "chart_id", "date", "rank", "track_name",
        F.col("artist_name_master").alias("artist_name"), "artist_name_local",
        F.col("line_track_id").alias("external_track_id"), F.col("line_artist_id").alias("external_artist_id"),
        "is_new", "rank_variation", "agency", F.lit(None).cast("boolean").alias("is_kpop_genre"), "size",
    )
    wk = sized(weekly_current(weekly_raw), ["chart_date"])
    editions = wk.select("chart_date").distinct().withColumn(
        "edition_superseded", F.lead("chart_date", WEEKLY_EDITIONS).over(Window.orderBy("chart_date")))
    weekly = wk.join(F.broadcast(editions), "chart_date", "left").select(
        F.lit("spaceshower").alias("label"), F.lit("weekly").alias("chart_id"),
        F.col("chart_date").alias("date"), "rank", "track_name",
        F.col("artist_name_master").alias("artist_name"), "artist_name_local",
        F.col("spaceshower_song_id").alias("external_track_id"),
        F.col("spaceshower_artist_id").alias("external_artist_id"),
        F.lit(None).cast("boolean").alias("is_new"), F.lit(None).cast("int").alias("rank_variation"),
        "agency", F.lit(None).cast("boolean").alias("is_kpop_genre"), "size", "edition_superseded",
    )
    none = F.lit(None).cast("date").alias("edition_superseded")
    return feed.select("*", none).unionByName(daily.select("*", none)).unionByName(weekly)


def rank_points(entries: DataFrame) -> DataFrame:
    """Ranked entries with ``points = greatest(size - rank + 1, 1)``; the size is counted here where the entries lack it."""
    entries = entries if "size" in entries.columns else sized(entries, ["label", "chart_id", "date"])
    return entries.where(F.col("rank").isNotNull()).withColumn(
        "points", F.greatest(F.col("size") - F.col("rank") + 1, F.lit(1)).cast("int"))


def chart_rank_points(feed_raw: DataFrame, daily_raw: DataFrame, weekly_raw: DataFrame) -> DataFrame:
    pts = rank_points(chart_entries(feed_raw, daily_raw, weekly_raw))
    return pts.select("label", "chart_id", "date", "rank", "size", "points", "track_name", "artist_name",
                      "external_track_id", "is_new", "rank_variation")


def _share(df: DataFrame, keys: list[str], bucket) -> DataFrame:
    """Entries per (chart, bucket) and each bucket's share of the chart size.

    One aggregation per (chart, bucket) (entries without a bucket form their own
    group, so they still count in the size); the size is a sum over one chart's
    few buckets."""
    per = df.groupBy(*keys, bucket.alias("agency")).agg(F.count(F.lit(1)).alias("charted_tracks"))
    per = per.withColumn("chart_size", F.sum("charted_tracks").over(Window.partitionBy(*keys)))
    return per.where(F.col("agency").isNotNull()).withColumn(
        "share_pct", round_half_up(F.lit(100.0) * F.col("charted_tracks") / F.col("chart_size"), 1))


def feed_chart_share(feed_raw: DataFrame) -> DataFrame:
    """Per storefront day: tracks per agency; unmatched K-pop rows pooled, other
    unmatched rows counted only in the chart size."""
    cur = feed_current(feed_raw)
    bucket = F.coalesce(F.col("agency"),
                        F.when(F.col("is_kpop_genre"), F.lit(UNMATCHED_KPOP_BUCKET)))
    return _share(cur, ["date", "country"], bucket).select(
        "date", "country", "agency", "charted_tracks", "chart_size", "share_pct")


def daily_chart_share(daily_raw: DataFrame) -> DataFrame:
    """Per genre chart and day: tracks per agency, every unmatched row in one bucket."""
    cur = daily_chart_upsert(daily_raw)
    bucket = F.coalesce(F.col("agency"), F.lit(UNMATCHED_BUCKET))
    per = cur.groupBy("chart_id", "date", bucket.alias("agency")).agg(
        F.count(F.lit(1)).alias("charted_tracks"), F.max("chart_date").alias("bucket_chart_date"))
    chart = Window.partitionBy("chart_id", "date")
    per = per.select("*", F.sum("charted_tracks").over(chart).alias("chart_size"),
                     F.max("bucket_chart_date").over(chart).alias("chart_date"))
    return per.select("chart_id", "date", "chart_date", "agency", "charted_tracks", "chart_size",
                      round_half_up(F.lit(100.0) * F.col("charted_tracks") / F.col("chart_size"), 1).alias("share_pct"))


def weekly_chart_share(weekly_raw: DataFrame) -> DataFrame:
    """Per weekly edition: tracks per agency, unmatched rows in one bucket."""
    cur = weekly_current(weekly_raw)
    return _share(cur, ["chart_date"], F.coalesce(F.col("agency"), F.lit(UNMATCHED_BUCKET))).select(
        "chart_date", "agency", "charted_tracks", "chart_size", "share_pct")


def feed_genre_share(feed_raw: DataFrame) -> DataFrame:
    """Per storefront day: entries flagged K-pop and their percentage of the chart."""
    cur = feed_current(feed_raw)
    agg = cur.groupBy("date", "country").agg(
        F.count_if(F.coalesce(F.col("is_kpop_genre"), F.lit(False))).alias("kpop_tracks"),
        F.count(F.lit(1)).alias("chart_size"))
    return agg.withColumn("kpop_pct", round_half_up(F.lit(100.0) * F.col("kpop_tracks") / F.col("chart_size"), 1)) \
              .select("date", "country", "kpop_tracks", "chart_size", "kpop_pct")


def cross_country_rank_gap(feed_raw: DataFrame) -> DataFrame:
    """Per track and day: its jp, kr and us ranks and their differences."""
    cur = feed_current(feed_raw).where(F.col("rank").isNotNull() & F.col("country").isin("jp", "kr", "us")
                                       & F.col("apple_track_id").isNotNull())
    country_order = F.when(F.col("country") == "jp", 0).when(F.col("country") == "kr", 1).otherwise(2)
    agg = cur.groupBy("date", "apple_track_id").agg(
        F.min(F.when(F.col("country") == "jp", F.col("rank"))).alias("rank_jp"),
        F.min(F.when(F.col("country") == "kr", F.col("rank"))).alias("rank_kr"),
        F.min(F.when(F.col("country") == "us", F.col("rank"))).alias("rank_us"),
        F.min_by("track_name", F.struct(F.col("rank"), country_order, F.col("track_name"))).alias("track_name"),
    )
    return agg.select(
        "date", "apple_track_id", "track_name", "rank_jp", "rank_kr", "rank_us",
        (F.col("rank_jp") - F.col("rank_kr")).alias("gap_jp_kr"),
        (F.col("rank_jp") - F.col("rank_us")).alias("gap_jp_us"),
        (F.col("rank_kr") - F.col("rank_us")).alias("gap_kr_us"),
    )


def storefront_top_tracks(feed_raw: DataFrame, as_of, n: int = 20, days: int = 7) -> DataFrame:
    """Per storefront, the top ``n`` tracks by rank points over ``days`` days."""
    cur = feed_current(feed_raw)
    entries = sized(cur, FEED_LIST).select("country", "date", "rank", "apple_track_id", "track_name", "artist_name_local", "size")
    start = F.date_sub(F.lit(as_of).cast("date"), days - 1)
    pts = (entries.where(F.col("rank").isNotNull() & F.col("date").between(start, F.lit(as_of).cast("date")))
           .withColumn("points", F.greatest(F.col("size") - F.col("rank") + 1, F.lit(1))))
    per_track = pts.groupBy("country", "apple_track_id").agg(
        F.sum("points").cast("bigint").alias("points"),
        F.count_distinct("date").cast("int").alias("days_on_chart"),
        F.min("rank").cast("int").alias("best_rank"),
        F.max_by(F.struct("track_name", "artist_name_local"),
                 F.struct(F.col("date"), -F.col("rank"))).alias("latest"),
    )
    normed = minmax_normalize(per_track, "points", "_norm", by=["country"])
    w = Window.partitionBy("country").orderBy(F.col("points").desc(), F.col("best_rank").asc(),
                                              F.col("apple_track_id").asc_nulls_first())
    ranked = normed.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    return ranked.select(
        "country", F.col("rank").cast("int").alias("rank"), "apple_track_id",
        F.col("latest.track_name").alias("track_name"), F.col("latest.artist_name_local").alias("artist_name_local"),
        "points", "days_on_chart", "best_rank", round_half_up("_norm", 6).alias("score"),
    )
