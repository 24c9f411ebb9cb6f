"""Typed facts with one current row per key: later loads replace earlier ones.

Each ``*_upsert`` function cleans raw landed rows (Unicode trim, blank text to NULL,
typed flags and dates), rejects rows with a NULL key and keeps one row per key by a
fixed order that ends in every column, so the result never depends on row order and
loading the same rows again changes nothing.  ``merge_upsert`` applies the same
reduction to a stored fact plus a new batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from chartwise.functions.text import clean, parse_flag, parse_iso_date
from chartwise.session import cut_lineage


def clean_strings(df: DataFrame) -> DataFrame:
    """Trim every text column and turn empty text into NULL."""
    return df.select(*[
        clean(f.name).alias(f.name) if isinstance(f.dataType, StringType) else F.col(f.name)
        for f in df.schema.fields
    ])


def latest_per_key(df: DataFrame, keys: list[str], order: list[str | Column], gather: list[str] | None = None) -> DataFrame:
    """One row per ``keys``: the greatest by ``order``, then by all remaining columns.

    ``order`` lists "greater wins" columns or expressions (NULL loses; negate a column where
    the smaller value wins).  The row itself is what is compared, so each value travels once.

    Without ``gather`` rows are pre-reduced on the map side before the shuffle on the key: a
    key with a huge number of repeated loads never reaches one task whole.  ``gather`` names
    those keys that make up a short list, such as one day's chart.  Such lists are brought
    together first and reduced there: wide rows with few repeats are sorted once, similar
    rows stay together, and what follows on the same list needs no further shuffle.
    """
    named = [c for c in order if isinstance(c, str)]
    rest = [c for c in df.columns if c not in keys and c not in named]
    row = F.struct(*[F.col(c) if isinstance(c, str) else c.alias(f"_by{i}") for i, c in enumerate(order)], *[F.col(c) for c in rest])
    if gather:
        df = df.repartition(*gather)
    return df.groupBy(*keys).agg(F.max(row).alias("_best")).select(
        *keys, *[F.col("_best")[c].alias(c) for c in df.columns if c not in keys])


# Up to so many repeated keys (8 bytes each) are sent to all tasks.
_FEW_REPEATS = 2_000_000


def latest_where_repeated(df: DataFrame, keys: list[str], order: list[str | Column], gather: list[str] | None = None) -> DataFrame:
    """The rows of ``latest_per_key`` where most keys have one row only: just the rows of repeated keys are shuffled.

    Repeated keys are found from the key columns alone and are known by a hash.  Where two keys share a hash, the rows of
    both are compared key by key as well, so the result is exact.  Very many repeated keys are left to a plain join.
    """
    repeated = cut_lineage(df.groupBy(*keys).count().where(F.col("count") > 1).select(F.xxhash64(*keys).alias("_key")).distinct())
    if repeated.count() <= _FEW_REPEATS:
        repeated = F.broadcast(repeated)
    keyed = df.withColumn("_key", F.xxhash64(*keys))
    alone = keyed.join(repeated, "_key", "left_anti").select(*df.columns)
    return alone.unionByName(latest_per_key(keyed.join(repeated, "_key", "left_semi").select(*df.columns), keys, order, gather))


def reject_null_keys(df: DataFrame, keys: list[str]) -> tuple[DataFrame, DataFrame]:
    """Split into (rows with every key set, rejected rows)."""
    ok = None
    for k in keys:
        cond = F.col(k).isNotNull()
        ok = cond if ok is None else ok & cond
    return df.where(ok), df.where(~ok)


SNAPSHOT_COLUMNS = [
    "date", "agency", "sub_agency", "artist_name", "youtube_subscribers", "youtube_total_views",
    "youtube_video_count", "youtube_channel_thumbnail", "wikipedia_pv_ja", "wikipedia_pv_en", "loaded_at",
]
SNAPSHOT_KEYS = ["date", "agency", "artist_name"]


def snapshot_order() -> list[str | Column]:
    return ["loaded_at", "youtube_subscribers", "youtube_total_views"]


def snapshot_typed(raw: DataFrame) -> DataFrame:
    return clean_strings(raw.select(*SNAPSHOT_COLUMNS))


def snapshot_upsert(raw: DataFrame) -> DataFrame:
    """Daily artist snapshots, one row per (date, agency, artist_name)."""
    ok, _ = reject_null_keys(snapshot_typed(raw), SNAPSHOT_KEYS)
    return latest_per_key(ok, SNAPSHOT_KEYS, snapshot_order()).select(*SNAPSHOT_COLUMNS)


FEED_COLUMNS = [
    "date", "feed_updated", "country", "rank", "track_name", "artist_name_local", "apple_artist_id",
    "apple_track_id", "release_date", "artwork_url", "is_kpop_genre", "agency", "sub_agency",
    "artist_name_master", "loaded_at",
]
FEED_KEYS = ["date", "country", "rank"]
# One storefront's list of one day.
FEED_LIST = ["date", "country"]


def feed_order() -> list[str | Column]:
    return ["loaded_at", "apple_track_id", "track_name"]


def feed_typed(raw: DataFrame) -> DataFrame:
    return clean_strings(raw.select(*FEED_COLUMNS).withColumns({
        "is_kpop_genre": parse_flag("is_kpop_genre", ("1",), ("0",)), "release_date": parse_iso_date("release_date")}))


def feed_chart_upsert(raw: DataFrame) -> DataFrame:
    """Storefront chart rows, one per (date, country, rank)."""
    ok, _ = reject_null_keys(feed_typed(raw), FEED_KEYS)
    return latest_per_key(ok, FEED_KEYS, feed_order(), FEED_LIST).select(*FEED_COLUMNS)


def feed_rejected(raw: DataFrame) -> DataFrame:
    _, bad = reject_null_keys(feed_typed(raw), FEED_KEYS)
    return bad


DAILY_COLUMNS = [
    "chart_id", "date", "chart_date", "rank", "rank_variation", "is_new", "track_name", "artist_name_local",
    "line_artist_id", "line_track_id", "score", "listened_count", "like_count", "artist_image_url",
    "album_image_url", "agency", "sub_agency", "artist_name_master", "match_status", "source_entry_url",
    "loaded_at",
]
DAILY_KEYS = ["chart_id", "date", "line_track_id"]
DAILY_LIST = ["chart_id", "date"]


def daily_order() -> list[str | Column]:
    return ["loaded_at", -F.col("rank")]


def daily_typed(raw: DataFrame) -> DataFrame:
    return clean_strings(raw.select(*DAILY_COLUMNS).withColumn("is_new", parse_flag("is_new")))


def daily_chart_upsert(raw: DataFrame) -> DataFrame:
    """Genre chart rows, one per (chart_id, date, line_track_id): a re-fetched track
    replaces its earlier row even when its rank changed."""
    ok, _ = reject_null_keys(daily_typed(raw), DAILY_KEYS)
    return latest_per_key(ok, DAILY_KEYS, daily_order(), DAILY_LIST).select(*DAILY_COLUMNS)


VIDEO_COLUMNS = [
    "date", "agency", "sub_agency", "artist_name", "youtube_channel_id", "selection", "rank", "video_id",
    "title", "url", "published_at", "view_count", "like_count", "comment_count", "thumbnail_url",
    "duration_sec", "category_id", "loaded_at",
]
VIDEO_KEYS = ["date", "video_id", "selection"]


def video_order() -> list[str | Column]:
    return ["loaded_at", -F.col("rank"), "view_count"]


def video_upsert(raw: DataFrame) -> DataFrame:
    """Daily video selections, one per (date, video_id, selection)."""
    ok, _ = reject_null_keys(clean_strings(raw.select(*VIDEO_COLUMNS)), VIDEO_KEYS)
    return latest_per_key(ok, VIDEO_KEYS, video_order()).select(*VIDEO_COLUMNS)


PRICE_COLUMNS = [
    "date", "trade_date", "agency", "ticker", "market", "exchange", "yahoo_symbol", "currency", "open",
    "high", "low", "close", "volume", "loaded_at",
]
PRICE_KEYS = ["date", "agency"]


def price_order() -> list[str | Column]:
    return ["loaded_at", "volume"]


def price_upsert(raw: DataFrame) -> DataFrame:
    """Share-price bars, one per (collection date, agency); a trade date repeated over
    several collection days stays under each."""
    ok, _ = reject_null_keys(clean_strings(raw.select(*PRICE_COLUMNS)), PRICE_KEYS)
    return latest_per_key(ok, PRICE_KEYS, price_order()).select(*PRICE_COLUMNS)


def merge_upsert(target: DataFrame, batch: DataFrame, keys: list[str], order: list[str | Column],
                 gather: list[str] | None = None) -> DataFrame:
    """Stored rows plus a new batch, reduced to one row per key by the same order.

    Equivalent to MERGE (matched replaced, new inserted, others kept) and idempotent:
    merging a batch twice gives the same table.
    """
    return latest_per_key(target.unionByName(batch), keys, order, gather)
