"""Identity reconciliation: track keys, track resolution, external-ID mining and
the artist and track registries.

Every lookup side is made unique before it is joined, so a repeated key can never
multiply rows.  Name matching joins on a normalised key and never on an empty one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartwise.functions.text import clean, hashed_track_id, match_key, parse_slash_or_dash_date
from chartwise.session import saved_once

MASTER_FILE_OF_POOL = "other_agency_master.csv"


# ---------------------------------------------------------------- track keys

def chart_title_pairs(feed_raw: DataFrame, daily_raw: DataFrame, weekly_raw: DataFrame,
                      since: str | None = None) -> DataFrame:
    """Distinct (artist_name, track_name) over every chart row with a canonical artist
    (storefront and genre-chart rows from ``since`` on, when given).

    Titles repeat on very many rows, so they are trimmed only after their repeats are gone."""
    cols = [F.col("artist_name_master").alias("artist_name"), "track_name"]
    if since:
        feed_raw = feed_raw.where(F.col("date") >= F.lit(since).cast("date"))
        daily_raw = daily_raw.where(F.col("date") >= F.lit(since).cast("date"))
    rows = (feed_raw.select(*cols).unionByName(daily_raw.select(*cols)).unionByName(weekly_raw.select(*cols)))
    written = rows.where(F.col("artist_name").isNotNull()).distinct()
    names = written.select(clean("artist_name").alias("artist_name"), clean("track_name").alias("track_name"))
    return names.where(F.col("artist_name").isNotNull()).distinct()


def with_track_keys(df: DataFrame, artist: str = "artist_name", title: str = "track_name") -> DataFrame:
    return df.withColumn("artist_key", match_key(artist)).withColumn("title_key", match_key(title))


def chart_track_keys(feed_raw: DataFrame, daily_raw: DataFrame, weekly_raw: DataFrame,
                     since: str | None = None) -> DataFrame:
    """Match keys and the hashed track ID of every distinct charted artist and title."""
    return hashed_track_keys(chart_title_pairs(feed_raw, daily_raw, weekly_raw, since))


def hashed_track_keys(pairs: DataFrame) -> DataFrame:
    """Match keys and the hashed track ID of distinct (artist_name, track_name) pairs."""
    return with_track_keys(pairs).withColumn("track_id", hashed_track_id("artist_key", "title_key")).select(
        "artist_name", "track_name", "artist_key", "title_key", "track_id")


def active_master(track_master: DataFrame, *more: str) -> DataFrame:
    """Master tracks whose trimmed status is blank or 'active' in any case, with keys
    (and the further text columns named in ``more``)."""
    m = track_master.select(
        *[clean(c).alias(c) for c in more],
        clean("track_id").alias("track_id"), clean("agency").alias("agency"),
        clean("sub_agency").alias("sub_agency"), clean("artist_name_en").alias("artist_name_en"),
        clean("track_name").alias("track_name"), clean("youtube_video_id").alias("youtube_video_id"),
        clean("artwork_url").alias("artwork_url"), clean("status").alias("status"),
    )
    m = m.where(F.col("status").isNull() | (F.lower("status") == "active"))
    return m.withColumn("m_artist_key", match_key("artist_name_en")).withColumn("m_title_key", match_key("track_name"))


# Lengths of the character runs by which titles are looked up.
_RUNS = (1, 2, 3, 4, 8)


def contained_titles(parts: DataFrame, wholes: DataFrame, least: int) -> DataFrame:
    """Which titles of an artist stand inside other titles of that artist: distinct (artist, part, whole).

    ``parts`` has (artist, part), ``wholes`` (artist, whole); only parts of ``least`` characters or more count.  A part is looked
    up by its first characters among the character runs of all wholes, so only titles that share such a run are
    compared, never all titles of an artist with each other.
    """
    sizes = [size for size in _RUNS if size >= least or size == max(r for r in _RUNS if r <= least)]
    length = F.length("part")
    first = F.lit(None).cast("string")
    for size in sizes:
        first = F.when(length >= size, F.substring("part", 1, size)).otherwise(first)
    looked_up = parts.where(length >= least).distinct().withColumn("run", first)

    def runs(size: int) -> Column:
        places = F.sequence(F.lit(1), F.length("whole") - size + 1)
        return F.when(F.length("whole") >= size, F.transform(places, lambda at: F.col("whole").substr(at, F.lit(size))))

    found = F.array_distinct(F.flatten(F.array_compact(F.array(*map(runs, sizes)))))
    indexed = wholes.distinct().select("artist", "whole", F.explode(found).alias("run"))
    return looked_up.join(indexed, ["artist", "run"]).where(F.col("whole").contains(F.col("part"))).select("artist", "part", "whole")


def resolve_tracks(keys: DataFrame, master: DataFrame) -> DataFrame:
    """Resolve keyed (artist_name, track_name) pairs to master track IDs.

    1) equal artist and title keys (smallest track_id), 2) the first master track of
    the same artist key, in (agency, artist, title, track_id) order, whose title key
    contains or is contained in the pair's (both at least 4 characters), 3) the pair's
    own hashed ID.  The empty artist key never matches.
    """
    k = keys.select("artist_name", "track_name", F.col("artist_key").alias("artist"), F.col("title_key").alias("title"),
                    F.col("track_id").alias("hashed_id"))
    m = master.where("m_artist_key != ''").groupBy(F.col("m_artist_key").alias("artist"), F.col("m_title_key").alias("title")).agg(
        F.min("track_id").alias("exact_id"),
        F.min(F.struct("agency", "artist_name_en", "track_name", F.col("track_id").alias("tid"))).alias("first"))
    charted, known = k.select("artist", "title"), m.select("artist", "title")
    inside = contained_titles(known.withColumnRenamed("title", "part"), charted.withColumnRenamed("title", "whole"), 4)
    around = contained_titles(charted.withColumnRenamed("title", "part"), known.withColumnRenamed("title", "whole"), 4)
    pairs = inside.select("artist", F.col("whole").alias("charted"), F.col("part").alias("title")).unionByName(
        around.select("artist", F.col("part").alias("charted"), F.col("whole").alias("title")))
    similar = pairs.join(m, ["artist", "title"]).groupBy("artist", F.col("charted").alias("title")).agg(
        F.min("first")["tid"].alias("contain_id"))
    out = k.join(m.select("artist", "title", "exact_id"), ["artist", "title"], "left").join(similar, ["artist", "title"], "left")
    return out.select(
        "artist_name", "track_name",
        F.coalesce("exact_id", "contain_id", "hashed_id").alias("track_id"),
        F.when(F.col("exact_id").isNotNull(), F.lit("exact"))
         .when(F.col("contain_id").isNotNull(), F.lit("contains"))
         .otherwise(F.lit("hashed")).alias("how"),
    )


def chart_track_resolution(feed_raw, daily_raw, weekly_raw, track_master, since: str | None = None) -> DataFrame:
    """Resolution of every charted pair (from ``since`` on for the daily charts, when given:
    a pair resolves the same way whatever other pairs exist).

    The pairs are written once: each rule reads them, and none of them reads the charts again."""
    keys = saved_once(chart_track_keys(feed_raw, daily_raw, weekly_raw, since), "track-keys")
    return resolve_tracks(keys, active_master(track_master))


# ---------------------------------------------------------------- observed IDs

def _latest_nonnull(value: str) -> Column:
    order = F.when(F.col(value).isNotNull(), F.struct("latest", value))
    return F.max_by(F.col(value), order)


_OBSERVED_TEXT = ("artist_id", "track_id", "artist_name_local", "artist_name_master", "track_name")


def _chart_rows(feed_raw: DataFrame, daily_raw: DataFrame, weekly_raw: DataFrame) -> DataFrame:
    """Every chart row as (platform, date, loaded_at, artist and track IDs and names), with its text as written."""
    feed = feed_raw.select(
        F.lit("apple").alias("platform"), "date", "loaded_at", F.col("apple_artist_id").alias("artist_id"),
        F.col("apple_track_id").alias("track_id"), "artist_name_local", "artist_name_master", "track_name")
    daily = daily_raw.select(
        F.lit("line").alias("platform"), "date", "loaded_at", F.col("line_artist_id").alias("artist_id"),
        F.col("line_track_id").alias("track_id"), "artist_name_local", "artist_name_master", "track_name")
    weekly = weekly_raw.select(
        F.lit("spaceshower").alias("platform"), parse_slash_or_dash_date("chart_date").alias("date"),
        F.lit(None).cast("timestamp").alias("loaded_at"), F.col("spaceshower_artist_id").alias("artist_id"),
        F.col("spaceshower_song_id").alias("track_id"), "artist_name_local", "artist_name_master", "track_name")
    return feed.unionByName(daily).unionByName(weekly)


def observed_rows(feed_raw: DataFrame, daily_raw: DataFrame, weekly_raw: DataFrame) -> DataFrame:
    """Every chart row as (platform, date, loaded_at, artist and track IDs and names)."""
    return _chart_rows(feed_raw, daily_raw, weekly_raw).withColumns({c: clean(c) for c in _OBSERVED_TEXT})


def observed_values(feed_raw: DataFrame, daily_raw: DataFrame, weekly_raw: DataFrame) -> DataFrame:
    """Every distinct set of IDs and names on the charts, with its date span and ``latest``, which orders the sets by
    their newest row: by its day, then by its load time.

    A song stands on the charts of many days and countries, so this is much smaller than the charts.  ``latest`` is a
    number, not a struct, as rows can then be reduced by hashing instead of sorting them; text is trimmed afterwards.
    """
    # Times are less than 10^18 microseconds apart.  A missing day or load time comes before all others.
    day = F.coalesce(F.unix_date("date"), F.lit(-10**9)).cast("decimal(10,0)")
    loaded = F.coalesce(F.unix_micros("loaded_at"), F.lit(-10**17)).cast("decimal(19,0)")
    rows = _chart_rows(feed_raw, daily_raw, weekly_raw)
    seen = rows.where(F.col("artist_id").isNotNull() | F.col("track_id").isNotNull()).groupBy("platform", *_OBSERVED_TEXT).agg(
        F.min("date").alias("first_seen"), F.max("date").alias("last_seen"),
        F.max(day * F.lit(10**18).cast("decimal(19,0)") + loaded).alias("latest"))
    return seen.withColumns({c: clean(c) for c in _OBSERVED_TEXT})


def observed_artist_ids(feed_raw, daily_raw, weekly_raw) -> DataFrame:
    """Every external artist ID ever charted: date span and the latest names seen."""
    return artist_ids(observed_values(feed_raw, daily_raw, weekly_raw))


def artist_ids(values: DataFrame) -> DataFrame:
    """The artist IDs among ``observed_values``."""
    return values.where(F.col("artist_id").isNotNull()).groupBy("platform", F.col("artist_id").alias("external_artist_id")).agg(
        F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"),
        _latest_nonnull("artist_name_local").alias("observed_name"),
        _latest_nonnull("artist_name_master").alias("chart_artist_name"),
    )


def observed_track_ids(feed_raw, daily_raw, weekly_raw) -> DataFrame:
    """Every external track ID ever charted: date span and the latest values seen."""
    return track_ids(observed_values(feed_raw, daily_raw, weekly_raw))


def track_ids(values: DataFrame) -> DataFrame:
    """The track IDs among ``observed_values``."""
    return values.where(F.col("track_id").isNotNull()).groupBy("platform", F.col("track_id").alias("external_track_id")).agg(
        F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"),
        _latest_nonnull("track_name").alias("observed_track_name"),
        _latest_nonnull("artist_name_local").alias("observed_artist_name"),
        _latest_nonnull("artist_name_master").alias("chart_artist_name"),
        _latest_nonnull("artist_id").alias("external_artist_id"),
    )


# Which observed values of an artist or track ID are kept: its column, its name in results, and the values by theirs.
_OBSERVED = {
    "artist": ("artist_id", "external_artist_id",
               {"observed_name": "artist_name_local", "chart_artist_name": "artist_name_master"}),
    "track": ("track_id", "external_track_id",
              {"observed_track_name": "track_name", "observed_artist_name": "artist_name_local",
               "chart_artist_name": "artist_name_master", "external_artist_id": "artist_id"}),
}


def id_summary(rows: DataFrame, kind: str) -> DataFrame:
    """One row per ID of ``kind`` in rows of ``observed_rows``: its date span and, for each value, the latest one with
    the time that makes it so.  Summaries of different days can be merged."""
    column, key, values = _OBSERVED[kind]
    latest = [F.when(F.col(value).isNotNull(), F.struct("date", "loaded_at", F.col(value).alias("value"))).alias(name)
              for name, value in values.items()]
    seen = rows.where(F.col(column).isNotNull()).select(
        "platform", F.col(column).alias(key), F.col("date").alias("first_seen"), F.col("date").alias("last_seen"), *latest)
    return merged_summaries(seen, kind)


def merged_summaries(summaries: DataFrame, kind: str) -> DataFrame:
    """The union of several summaries as one."""
    _, key, values = _OBSERVED[kind]
    return summaries.groupBy("platform", key).agg(
        F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"), *[F.max(name).alias(name) for name in values])


def summarised_ids(summary: DataFrame, kind: str) -> DataFrame:
    """The rows that ``observed_artist_ids`` or ``observed_track_ids`` give for the summarised days."""
    _, key, values = _OBSERVED[kind]
    return summary.select("platform", key, "first_seen", "last_seen", *[F.col(name)["value"].alias(name) for name in values])


# ---------------------------------------------------------------- artist matching

def roster_names(roster: DataFrame) -> DataFrame:
    """Distinct trimmed roster names with their key, greatest agency, greatest
    sub-agency and smallest source file."""
    r = roster.select(clean("artist_name_en").alias("name"), clean("agency").alias("agency"),
                      clean("sub_agency").alias("sub_agency"), clean("source_file").alias("source_file"))
    return (r.where(F.col("name").isNotNull()).groupBy("name")
            .agg(F.max("agency").alias("agency"), F.max("sub_agency").alias("sub_agency"),
                 F.min("source_file").alias("source_file"))
            .withColumn("name_key", match_key("name")))


def _key_hits(names: DataFrame) -> DataFrame:
    """Per non-empty name key: the number of distinct names and, when exactly one, it."""
    return (names.where(F.col("name_key") != "").groupBy("name_key")
            .agg(F.count(F.lit(1)).alias("hits"), F.min("name").alias("only_name"),
                 F.sort_array(F.collect_set("name")).alias("all_names")))


def artist_id_matching(observed: DataFrame, roster: DataFrame) -> DataFrame:
    """Match each observed artist ID to a roster artist by a fixed cascade.

    1) storefront ID listed in the roster, 2) observed name key matches exactly one
    roster name, 3) the chart's canonical name matches exactly one, 4) the chart's
    canonical name as an unverified candidate, 5) unmatched with the reason.
    """
    names = roster_names(roster)
    hits = _key_hits(names)
    by_id = (roster.select(clean("apple_artist_id").alias("rid"), clean("artist_name_en").alias("rname"))
             .where(F.col("rid").isNotNull() & F.col("rname").isNotNull())
             .groupBy("rid").agg(F.min("rname").alias("id_name")))
    o = observed.withColumn("obs_key", match_key("observed_name")).withColumn("chart_key", match_key("chart_artist_name"))
    o = o.join(by_id,
               (F.col("platform") == "apple") & (F.col("external_artist_id") == F.col("rid")), "left").drop("rid")
    h1 = hits.select(F.col("name_key").alias("obs_key"), F.col("hits").alias("obs_hits"),
                     F.col("only_name").alias("obs_name"), F.col("all_names").alias("obs_all"))
    h2 = hits.select(F.col("name_key").alias("chart_key"), F.col("hits").alias("chart_hits"),
                     F.col("only_name").alias("chart_name"))
    o = o.join(h1, "obs_key", "left").join(h2, "chart_key", "left")
    rule2 = (F.col("obs_key") != "") & (F.col("obs_hits") == 1)
    rule3 = (F.col("chart_key") != "") & (F.col("chart_hits") == 1)
    rule4 = F.col("chart_artist_name").isNotNull()
    artist = (F.when(F.col("id_name").isNotNull(), F.col("id_name"))
              .when(rule2, F.col("obs_name")).when(rule3, F.col("chart_name"))
              .when(rule4, F.col("chart_artist_name")))
    status = (F.when(F.col("id_name").isNotNull() | rule2 | rule3, F.lit("confirmed"))
              .when(rule4, F.lit("candidate")).otherwise(F.lit("unmatched")))
    ambiguous = F.concat(F.lit("ambiguous:['"), F.array_join("obs_all", "', '"), F.lit("']"))
    reason = (F.when(F.col("id_name").isNotNull(), F.lit("apple_artist_id"))
              .when(rule2, F.lit("exact_name")).when(rule3, F.lit("chart_artist_name_master"))
              .when(rule4, F.lit("chart_artist_name_master_unverified"))
              .when(F.col("obs_key") == "", F.lit("empty_name"))
              .when(F.col("obs_hits") > 1, ambiguous)
              .otherwise(F.lit("no_master_match")))
    matched = o.select("platform", "external_artist_id", artist.alias("artist_name_en"), status.alias("match_status"),
                       reason.alias("reason"), "observed_name", "first_seen", "last_seen")
    agencies = names.select(F.col("name").alias("artist_name_en"), "agency", F.col("source_file").alias("roster_file"))
    return matched.join(agencies, "artist_name_en", "left").select(
        "platform", "external_artist_id", "artist_name_en", "agency", "match_status", "reason",
        "observed_name", "first_seen", "last_seen", "roster_file")


REGISTRY_COLUMNS = ["platform", "external_artist_id", "artist_name_en", "source_file", "match_status",
                    "observed_name", "first_seen", "last_seen", "notes"]


def empty_artist_registry(spark) -> DataFrame:
    return spark.createDataFrame([], "platform string, external_artist_id string, artist_name_en string, "
                                     "source_file string, match_status string, observed_name string, "
                                     "first_seen date, last_seen date, notes string")


def merge_artist_registry(previous: DataFrame, matches: DataFrame) -> DataFrame:
    """Upsert the artist registry with sticky confirmations.

    A stored confirmed row with a name keeps its identity (its observed name and
    dates still update); a confirmed or candidate row is never demoted; rows not
    observed again are kept as they are.  Merging the same matches again changes
    nothing.
    """
    p = previous.select([F.col(c).alias("p_" + c) for c in REGISTRY_COLUMNS])
    new = matches.select(
        "platform", "external_artist_id", "artist_name_en",
        F.when(F.col("match_status") != "unmatched", F.col("roster_file")).alias("source_file"),
        "match_status", "observed_name", "first_seen", "last_seen", F.col("reason").alias("notes"))
    j = new.join(p, (F.col("platform") == F.col("p_platform"))
                 & (F.col("external_artist_id") == F.col("p_external_artist_id")), "full")
    seen = F.col("platform").isNotNull()
    sticky = (F.col("p_match_status") == "confirmed") & F.col("p_artist_name_en").isNotNull()
    has_match = F.col("match_status").isin("confirmed", "candidate") & F.col("artist_name_en").isNotNull()
    keep_prev_status = F.col("p_match_status").isin("confirmed", "candidate")

    def pick(c):
        return (F.when(~seen | sticky, F.col("p_" + c)).when(has_match, F.col(c))
                .when(keep_prev_status, F.col("p_" + c)).otherwise(F.col(c)))

    return j.select(
        F.coalesce("platform", "p_platform").alias("platform"),
        F.coalesce("external_artist_id", "p_external_artist_id").alias("external_artist_id"),
        pick("artist_name_en").alias("artist_name_en"),
        pick("source_file").alias("source_file"),
        pick("match_status").alias("match_status"),
        F.coalesce("observed_name", "p_observed_name").alias("observed_name"),
        F.least("first_seen", "p_first_seen").alias("first_seen"),
        F.greatest("last_seen", "p_last_seen").alias("last_seen"),
        pick("notes").alias("notes"),
    )


def artist_review_queue(matches: DataFrame) -> DataFrame:
    """Every observed artist ID once, with its suggestion, status and reason."""
    return matches.select(
        "platform", "external_artist_id", "observed_name",
        F.col("artist_name_en").alias("suggested_artist_name_en"),
        F.col("roster_file").alias("suggested_source_file"),
        F.col("agency").alias("suggested_agency"),
        "match_status", "first_seen", "last_seen", F.col("reason").alias("notes"))


# ---------------------------------------------------------------- track registry

TRACK_REGISTRY_COLUMNS = ["platform", "external_track_id", "artist_name_en", "track_name", "source_file",
                          "match_status", "observed_artist_name", "observed_track_name", "first_seen",
                          "last_seen", "notes"]


def empty_track_registry(spark) -> DataFrame:
    return spark.createDataFrame([], "platform string, external_track_id string, artist_name_en string, "
                                     "track_name string, source_file string, match_status string, "
                                     "observed_artist_name string, observed_track_name string, first_seen date, "
                                     "last_seen date, notes string")


def merge_track_registry(previous: DataFrame, observed_tracks: DataFrame, artist_registry: DataFrame,
                         roster: DataFrame) -> DataFrame:
    """Link external track IDs to roster artists.

    A stored confirmed row is kept; else the chart's canonical artist, when it is a
    roster name, confirms it; else the observed artist key is looked up among that
    platform's aliases (observed and canonical names of confirmed or candidate
    artist-registry rows) and inherits that status; else unmatched, never demoting a
    stored status.  A stored track name is kept.  Empty keys never match.
    """
    names = roster_names(roster).select(F.col("name").alias("canon"), F.col("source_file").alias("canon_file"))
    reg = artist_registry.where(F.col("match_status").isin("confirmed", "candidate") & F.col("artist_name_en").isNotNull())
    aliases = (reg.select("platform", F.col("observed_name").alias("alias"), "artist_name_en", "match_status")
               .unionByName(reg.select("platform", F.col("artist_name_en").alias("alias"), "artist_name_en", "match_status"))
               .withColumn("alias_key", match_key("alias")).where(F.col("alias_key") != "")
               .groupBy("platform", "alias_key")
               .agg(F.min_by(F.struct("artist_name_en", "match_status"),
                             F.struct(F.when(F.col("match_status") == "confirmed", 0).otherwise(1), "artist_name_en"))
                    .alias("a")))
    o = (observed_tracks.withColumn("alias_key", match_key("observed_artist_name"))
         .join(names, F.col("chart_artist_name") == F.col("canon"), "left")
         .join(aliases, ["platform", "alias_key"], "left"))
    artist = F.when(F.col("canon").isNotNull(), F.col("canon")).otherwise(F.col("a.artist_name_en"))
    status = (F.when(F.col("canon").isNotNull(), F.lit("confirmed"))
              .when(F.col("a").isNotNull(), F.col("a.match_status")).otherwise(F.lit("unmatched")))
    notes = (F.when(F.col("canon").isNotNull(), F.lit("chart_artist_name_master"))
             .when(F.col("a").isNotNull(), F.lit("artist_alias")).otherwise(F.lit("no_artist_match")))
    new = o.select("platform", "external_track_id", artist.alias("artist_name_en"),
                   F.col("observed_track_name").alias("track_name"), F.col("canon_file").alias("source_file"),
                   status.alias("match_status"), "observed_artist_name", "observed_track_name",
                   "first_seen", "last_seen", notes.alias("notes"))
    p = previous.select([F.col(c).alias("p_" + c) for c in TRACK_REGISTRY_COLUMNS])
    j = new.join(p, (F.col("platform") == F.col("p_platform"))
                 & (F.col("external_track_id") == F.col("p_external_track_id")), "full")
    seen = F.col("platform").isNotNull()
    sticky = F.col("p_match_status") == "confirmed"
    upgrade = F.col("match_status").isin("confirmed", "candidate")
    keep_prev = F.col("p_match_status").isin("confirmed", "candidate")

    def pick(c):
        return (F.when(~seen | sticky, F.col("p_" + c)).when(upgrade, F.col(c))
                .when(keep_prev, F.col("p_" + c)).otherwise(F.col(c)))

    return j.select(
        F.coalesce("platform", "p_platform").alias("platform"),
        F.coalesce("external_track_id", "p_external_track_id").alias("external_track_id"),
        pick("artist_name_en").alias("artist_name_en"),
        F.coalesce("p_track_name", "track_name").alias("track_name"),
        pick("source_file").alias("source_file"),
        pick("match_status").alias("match_status"),
        F.coalesce("observed_artist_name", "p_observed_artist_name").alias("observed_artist_name"),
        F.coalesce("observed_track_name", "p_observed_track_name").alias("observed_track_name"),
        F.least("first_seen", "p_first_seen").alias("first_seen"),
        F.greatest("last_seen", "p_last_seen").alias("last_seen"),
        pick("notes").alias("notes"),
    )


def canonical_tracks(track_registry: DataFrame) -> DataFrame:
    """Group confirmed and candidate registry rows by hashed track ID: the longest
    spelling (ties alphabetical), platforms, reasons and date span."""
    r = track_registry.where(F.col("match_status").isin("confirmed", "candidate")
                             & F.col("artist_name_en").isNotNull() & F.col("track_name").isNotNull())
    keyed = with_track_keys(r, "artist_name_en", "track_name").withColumn(
        "track_id", hashed_track_id("artist_key", "title_key"))
    return keyed.groupBy("track_id").agg(
        F.min_by("artist_name_en", F.struct(-F.length("artist_name_en"), F.col("artist_name_en"))).alias("artist_name_en"),
        F.min_by("track_name", F.struct(-F.length("track_name"), F.col("track_name"))).alias("track_name"),
        F.array_join(F.sort_array(F.collect_set("platform")), "|").alias("platforms"),
        F.array_join(F.sort_array(F.collect_set(F.concat(F.lit("chart:"), F.col("platform")))), "|").alias("selection_reason"),
        F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"),
    )


def enrich_via_registry(entries: DataFrame, registry: DataFrame, roster: DataFrame) -> DataFrame:
    """Two hops: (platform, external artist ID) to canonical name through confirmed or
    candidate registry rows, then name to the greatest roster agency and sub-agency."""
    reg = (registry.where(F.col("match_status").isin("confirmed", "candidate"))
           .select(F.col("platform").alias("r_platform"), F.col("external_artist_id").alias("r_id"),
                   F.col("artist_name_en").alias("artist_name_master"), F.col("match_status").alias("r_status")))
    names = roster_names(roster).select(F.col("name").alias("artist_name_master"), "agency", "sub_agency")
    j = entries.join(reg, (F.col("platform") == F.col("r_platform")) & (F.col("external_artist_id") == F.col("r_id")), "left")
    j = j.withColumn("match_status", F.coalesce(F.col("r_status"), F.lit("unmatched")))
    return j.join(names, "artist_name_master", "left").drop("r_platform", "r_id", "r_status")
