"""Reference SQL for DuckDB over the same input tables (registered as views under
their table names).  Each constant states, independently of the Spark plans, what
one job returns; the tests run both and compare the rows.

The text helpers mirror the engine's rules: trim Unicode white space, blank text
is NULL, and a match key keeps only a-z and 0-9 after lower-casing.
"""

from __future__ import annotations

# Code points trimmed as white space: \t \n \v \f \r, the separators 0x1c-0x1f,
# space, NEL, no-break space, Ogham space, U+2000-U+200A, U+2028, U+2029, U+202F,
# U+205F and the ideographic space U+3000.
_WS_CODES = [9, 10, 11, 12, 13, 28, 29, 30, 31, 32, 133, 160, 5760, *range(8192, 8203), 8232, 8233, 8239, 8287, 12288]
_WS = "||".join(f"chr({c})" for c in _WS_CODES)


def _c(x: str) -> str:
    """Trimmed text with blank as NULL."""
    return f"NULLIF(trim({x}, {_WS}), '')"


def _key(x: str) -> str:
    return f"regexp_replace(lower(coalesce({x}, '')), '[^a-z0-9]', '', 'g')"


def _round(x: str, n: int) -> str:
    return f"(sign({x}) * floor(abs({x}) * {10 ** n}.0 + 0.5) / {10 ** n}.0)"


SNAPSHOT_CLEAN = f"""
SELECT date, {_c('agency')} AS agency, {_c('sub_agency')} AS sub_agency, {_c('artist_name')} AS artist_name,
       youtube_subscribers, youtube_total_views, youtube_video_count,
       {_c('youtube_channel_thumbnail')} AS youtube_channel_thumbnail, wikipedia_pv_ja, wikipedia_pv_en, loaded_at
FROM artist_snapshots"""

SNAPSHOT_UPSERT_SQL = f"""
WITH t AS ({SNAPSHOT_CLEAN}),
r AS (SELECT *, row_number() OVER (PARTITION BY date, agency, artist_name
        ORDER BY loaded_at DESC NULLS LAST, youtube_subscribers DESC NULLS LAST, youtube_total_views DESC NULLS LAST,
                 sub_agency DESC NULLS LAST, youtube_video_count DESC NULLS LAST,
                 youtube_channel_thumbnail DESC NULLS LAST, wikipedia_pv_ja DESC NULLS LAST,
                 wikipedia_pv_en DESC NULLS LAST) AS rn
      FROM t WHERE date IS NOT NULL AND agency IS NOT NULL AND artist_name IS NOT NULL)
SELECT date, agency, sub_agency, artist_name, youtube_subscribers, youtube_total_views, youtube_video_count,
       youtube_channel_thumbnail, wikipedia_pv_ja, wikipedia_pv_en, loaded_at
FROM r WHERE rn = 1"""

_FEED_TEXT = ["feed_updated", "country", "track_name", "artist_name_local", "apple_artist_id", "apple_track_id",
              "artwork_url", "agency", "sub_agency", "artist_name_master"]
FEED_TYPED = f"""
SELECT date, {', '.join(f'{_c(c)} AS {c}' for c in _FEED_TEXT)}, rank,
       CASE WHEN {_c('release_date')} SIMILAR TO '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}'
            THEN TRY_CAST({_c('release_date')} AS DATE) END AS release_date,
       CASE {_c('is_kpop_genre')} WHEN '1' THEN TRUE WHEN '0' THEN FALSE END AS is_kpop_genre,
       loaded_at
FROM feed_chart"""

FEED_CHART_UPSERT_SQL = f"""
WITH t AS ({FEED_TYPED}),
r AS (SELECT *, row_number() OVER (PARTITION BY date, country, rank
        ORDER BY loaded_at DESC NULLS LAST, apple_track_id DESC NULLS LAST, track_name DESC NULLS LAST,
                 feed_updated DESC NULLS LAST, artist_name_local DESC NULLS LAST, apple_artist_id DESC NULLS LAST,
                 release_date DESC NULLS LAST, artwork_url DESC NULLS LAST, is_kpop_genre DESC NULLS LAST,
                 agency DESC NULLS LAST, sub_agency DESC NULLS LAST, artist_name_master DESC NULLS LAST) AS rn
      FROM t WHERE date IS NOT NULL AND country IS NOT NULL AND rank IS NOT NULL)
SELECT date, feed_updated, country, rank, track_name, artist_name_local, apple_artist_id, apple_track_id,
       release_date, artwork_url, is_kpop_genre, agency, sub_agency, artist_name_master, loaded_at
FROM r WHERE rn = 1"""

FEED_CURRENT = f"""
SELECT date, feed_updated, country, rank, track_name, artist_name_local, apple_artist_id, apple_track_id,
       release_date, artwork_url, is_kpop_genre, agency, sub_agency, artist_name_master
FROM ({FEED_CHART_UPSERT_SQL})
UNION ALL
SELECT DISTINCT date, feed_updated, country, rank, track_name, artist_name_local, apple_artist_id, apple_track_id,
       release_date, artwork_url, is_kpop_genre, agency, sub_agency, artist_name_master
FROM ({FEED_TYPED}) WHERE rank IS NULL AND date IS NOT NULL AND country IS NOT NULL"""

_DAILY_TEXT = ["chart_id", "track_name", "artist_name_local", "line_artist_id", "line_track_id", "artist_image_url",
               "album_image_url", "agency", "sub_agency", "artist_name_master", "match_status", "source_entry_url"]
DAILY_TYPED = f"""
SELECT {', '.join(f'{_c(c)} AS {c}' for c in _DAILY_TEXT)}, date, chart_date, rank, rank_variation,
       CASE WHEN lower({_c('is_new')}) IN ('1', 'true', 'yes') THEN TRUE
            WHEN lower({_c('is_new')}) IN ('0', 'false', 'no') THEN FALSE END AS is_new,
       score, listened_count, like_count, loaded_at
FROM daily_chart"""

DAILY_CHART_UPSERT_SQL = f"""
WITH t AS ({DAILY_TYPED}),
r AS (SELECT *, row_number() OVER (PARTITION BY chart_id, date, line_track_id
        ORDER BY loaded_at DESC NULLS LAST, rank ASC NULLS LAST, chart_date DESC NULLS LAST,
                 rank_variation DESC NULLS LAST, is_new DESC NULLS LAST, track_name DESC NULLS LAST,
                 artist_name_local DESC NULLS LAST, line_artist_id DESC NULLS LAST, score DESC NULLS LAST,
                 listened_count DESC NULLS LAST, like_count DESC NULLS LAST, artist_image_url DESC NULLS LAST,
                 album_image_url DESC NULLS LAST, agency DESC NULLS LAST, sub_agency DESC NULLS LAST,
                 artist_name_master DESC NULLS LAST, match_status DESC NULLS LAST,
                 source_entry_url DESC NULLS LAST) AS rn
      FROM t WHERE chart_id IS NOT NULL AND date IS NOT NULL AND line_track_id IS NOT NULL)
SELECT chart_id, date, chart_date, rank, rank_variation, is_new, track_name, artist_name_local, line_artist_id,
       line_track_id, score, listened_count, like_count, artist_image_url, album_image_url, agency, sub_agency,
       artist_name_master, match_status, source_entry_url, loaded_at
FROM r WHERE rn = 1"""

WEEKLY_CURRENT = f"""
SELECT CASE WHEN {_c('chart_date')} SIMILAR TO '[0-9]{{4}}[-/][0-9]{{1,2}}[-/][0-9]{{1,2}}'
            THEN TRY_CAST(replace({_c('chart_date')}, '/', '-') AS DATE) END AS chart_date,
       CASE WHEN {_c('rank')} SIMILAR TO '[+-]?[0-9]+' THEN TRY_CAST({_c('rank')} AS INTEGER) END AS rank,
       {_c('track_name')} AS track_name, {_c('artist_name_local')} AS artist_name_local,
       {_c('spaceshower_artist_id')} AS spaceshower_artist_id, {_c('spaceshower_song_id')} AS spaceshower_song_id,
       {_c('agency')} AS agency, {_c('artist_name_master')} AS artist_name_master
FROM (SELECT DISTINCT * FROM weekly_chart)"""

CHART_ENTRIES = f"""
SELECT 'apple_' || country AS label, country AS chart_id, date, rank, track_name, artist_name_master AS artist_name,
       apple_track_id AS external_track_id, CAST(NULL AS BOOLEAN) AS is_new, CAST(NULL AS INTEGER) AS rank_variation
FROM ({FEED_CURRENT})
UNION ALL
SELECT 'line', chart_id, date, rank, track_name, artist_name_master, line_track_id, is_new, rank_variation
FROM ({DAILY_CHART_UPSERT_SQL})
UNION ALL
SELECT 'spaceshower', 'weekly', chart_date, rank, track_name, artist_name_master, spaceshower_song_id, NULL, NULL
FROM ({WEEKLY_CURRENT}) WHERE chart_date IS NOT NULL"""

CHART_RANK_POINTS_SQL = f"""
WITH e AS ({CHART_ENTRIES}),
s AS (SELECT *, count(*) OVER (PARTITION BY label, chart_id, date) AS size FROM e)
SELECT label, chart_id, date, rank, CAST(size AS INTEGER) AS size,
       CAST(greatest(size - rank + 1, 1) AS INTEGER) AS points, track_name, artist_name, external_track_id,
       is_new, rank_variation
FROM s WHERE rank IS NOT NULL"""

CHART_CAREERS_SQL = f"""
WITH e AS (SELECT CASE WHEN starts_with(label, 'apple_') THEN 'apple' ELSE label END AS platform, chart_id, date, rank,
                  external_track_id, track_name
           FROM ({CHART_RANK_POINTS_SQL}) WHERE date IS NOT NULL),
d AS (SELECT *, dense_rank() OVER (PARTITION BY platform, chart_id ORDER BY date) AS edition,
             max(date) OVER (PARTITION BY platform, chart_id) AS newest FROM e),
s AS (SELECT * FROM d WHERE external_track_id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY platform, chart_id, external_track_id, date
                                 ORDER BY rank, track_name NULLS LAST) = 1),
r AS (SELECT *, edition - row_number() OVER song AS run, first_value(track_name) OVER (song_back) AS latest_name,
             first_value(rank) OVER song AS first_rank, min(rank) OVER (PARTITION BY platform, chart_id, external_track_id) AS peak
      FROM s WINDOW song AS (PARTITION BY platform, chart_id, external_track_id ORDER BY date),
                    song_back AS (PARTITION BY platform, chart_id, external_track_id ORDER BY date DESC)),
l AS (SELECT platform, chart_id, external_track_id, max(n) AS longest FROM (
        SELECT platform, chart_id, external_track_id, run, count(*) AS n FROM r GROUP BY ALL) GROUP BY ALL)
SELECT platform, chart_id, external_track_id, any_value(latest_name) AS track_name, min(date) AS debut_date,
       max(first_rank) AS debut_rank, min(rank) AS peak_rank, min(date) FILTER (WHERE rank = peak) AS peak_date,
       CAST(count(*) AS INTEGER) AS editions, CAST(count(*) FILTER (WHERE rank = peak) AS INTEGER) AS editions_at_peak,
       CAST(count(DISTINCT run) AS INTEGER) AS runs, CAST(max(longest) AS INTEGER) AS longest_run, max(date) AS last_date,
       max(date) = max(newest) AS on_chart
FROM r JOIN l USING (platform, chart_id, external_track_id) GROUP BY ALL"""

FEED_CHART_SHARE_SQL = f"""
WITH e AS ({FEED_CURRENT}),
b AS (SELECT date, country, coalesce(agency, CASE WHEN is_kpop_genre THEN '(未登録K-pop)' END) AS bucket,
             count(*) OVER (PARTITION BY date, country) AS chart_size FROM e)
SELECT date, country, bucket AS agency, count(*) AS charted_tracks, max(chart_size) AS chart_size,
       {_round('100.0 * count(*) / max(chart_size)', 1)} AS share_pct
FROM b WHERE bucket IS NOT NULL GROUP BY date, country, bucket"""

DAILY_CHART_SHARE_SQL = f"""
WITH e AS ({DAILY_CHART_UPSERT_SQL}),
b AS (SELECT chart_id, date, coalesce(agency, '(未登録)') AS bucket,
             count(*) OVER (PARTITION BY chart_id, date) AS chart_size,
             max(chart_date) OVER (PARTITION BY chart_id, date) AS chart_date FROM e)
SELECT chart_id, date, max(chart_date) AS chart_date, bucket AS agency, count(*) AS charted_tracks,
       max(chart_size) AS chart_size, {_round('100.0 * count(*) / max(chart_size)', 1)} AS share_pct
FROM b GROUP BY chart_id, date, bucket"""

WEEKLY_CHART_SHARE_SQL = f"""
WITH e AS ({WEEKLY_CURRENT}),
b AS (SELECT chart_date, coalesce(agency, '(未登録)') AS bucket, count(*) OVER (PARTITION BY chart_date) AS chart_size
      FROM e WHERE chart_date IS NOT NULL)
SELECT chart_date, bucket AS agency, count(*) AS charted_tracks, max(chart_size) AS chart_size,
       {_round('100.0 * count(*) / max(chart_size)', 1)} AS share_pct
FROM b GROUP BY chart_date, bucket"""

FEED_GENRE_SHARE_SQL = f"""
SELECT date, country, count(*) FILTER (WHERE is_kpop_genre) AS kpop_tracks, count(*) AS chart_size,
       {_round('100.0 * count(*) FILTER (WHERE is_kpop_genre) / count(*)', 1)} AS kpop_pct
FROM ({FEED_CURRENT}) GROUP BY date, country"""

CROSS_COUNTRY_RANK_GAP_SQL = f"""
WITH e AS (SELECT * FROM ({FEED_CURRENT})
           WHERE rank IS NOT NULL AND country IN ('jp', 'kr', 'us') AND apple_track_id IS NOT NULL),
g AS (SELECT date, apple_track_id,
             min(rank) FILTER (WHERE country = 'jp') AS rank_jp, min(rank) FILTER (WHERE country = 'kr') AS rank_kr,
             min(rank) FILTER (WHERE country = 'us') AS rank_us,
             arg_min_null(track_name, [rank, CASE country WHEN 'jp' THEN 0 WHEN 'kr' THEN 1 ELSE 2 END]) AS track_name
      FROM e GROUP BY date, apple_track_id)
SELECT date, apple_track_id, track_name, rank_jp, rank_kr, rank_us, rank_jp - rank_kr AS gap_jp_kr,
       rank_jp - rank_us AS gap_jp_us, rank_kr - rank_us AS gap_kr_us
FROM g"""

CHART_TRACK_KEYS_SQL = f"""
WITH p AS (
  SELECT DISTINCT artist_name, track_name FROM (
    SELECT {_c('artist_name_master')} AS artist_name, {_c('track_name')} AS track_name FROM feed_chart
    UNION ALL SELECT {_c('artist_name_master')}, {_c('track_name')} FROM daily_chart
    UNION ALL SELECT {_c('artist_name_master')}, {_c('track_name')} FROM weekly_chart)
  WHERE artist_name IS NOT NULL),
k AS (SELECT artist_name, track_name, {_key('artist_name')} AS artist_key, {_key('track_name')} AS title_key FROM p)
SELECT artist_name, track_name, artist_key, title_key,
       'trk_' || substr(sha1(artist_key || '|' || title_key), 1, 12) AS track_id
FROM k"""

ACTIVE_MASTER = f"""
SELECT {_c('track_id')} AS track_id, {_c('agency')} AS agency, {_c('artist_name_en')} AS artist_name_en,
       {_c('track_name')} AS track_name, {_key('artist_name_en')} AS m_artist_key, {_key('track_name')} AS m_title_key
FROM track_master
WHERE {_c('status')} IS NULL OR lower({_c('status')}) = 'active'"""

CHART_TRACK_RESOLUTION_SQL = f"""
WITH k AS ({CHART_TRACK_KEYS_SQL}), m AS ({ACTIVE_MASTER}),
ex AS (SELECT k.artist_name, k.track_name, min(m.track_id) AS exact_id
       FROM k JOIN m ON k.artist_key = m.m_artist_key AND k.title_key = m.m_title_key
       WHERE k.artist_key <> '' GROUP BY ALL),
ct AS (SELECT k.artist_name, k.track_name,
              arg_min(m.track_id, [m.agency, m.artist_name_en, m.track_name, m.track_id]) AS contain_id
       FROM k JOIN m ON k.artist_key = m.m_artist_key
       WHERE k.artist_key <> '' AND length(k.title_key) >= 4 AND length(m.m_title_key) >= 4
         AND (contains(m.m_title_key, k.title_key) OR contains(k.title_key, m.m_title_key))
       GROUP BY ALL)
SELECT k.artist_name, k.track_name, coalesce(exact_id, contain_id, k.track_id) AS track_id,
       CASE WHEN exact_id IS NOT NULL THEN 'exact' WHEN contain_id IS NOT NULL THEN 'contains' ELSE 'hashed' END AS how
FROM k
LEFT JOIN ex ON ex.artist_name = k.artist_name AND ex.track_name IS NOT DISTINCT FROM k.track_name
LEFT JOIN ct ON ct.artist_name = k.artist_name AND ct.track_name IS NOT DISTINCT FROM k.track_name"""

ARTIST_SNAPSHOT_LAG_SQL = f"""
SELECT date, agency, artist_name, youtube_subscribers, youtube_total_views,
       lag(youtube_subscribers) OVER w AS youtube_subscribers_prev,
       lag(youtube_total_views) OVER w AS youtube_total_views_prev
FROM ({SNAPSHOT_UPSERT_SQL})
WINDOW w AS (PARTITION BY agency, artist_name ORDER BY date)"""

ARTIST_METRICS_7D_SQL = f"""
WITH s AS ({SNAPSHOT_UPSERT_SQL})
SELECT a.date, a.agency, a.sub_agency, a.artist_name, a.youtube_subscribers, a.youtube_total_views,
       a.wikipedia_pv_ja, a.wikipedia_pv_en,
       a.youtube_subscribers - b.youtube_subscribers AS subscribers_delta_7d,
       a.youtube_total_views - b.youtube_total_views AS views_delta_7d
FROM s a LEFT JOIN s b ON a.agency = b.agency AND a.artist_name = b.artist_name AND b.date = a.date - 7"""

ARTIST_COUNTER_DELTAS_SQL = f"""
WITH s AS ({SNAPSHOT_UPSERT_SQL})
SELECT a.date, a.agency, a.artist_name,
       a.youtube_subscribers - b.youtube_subscribers AS subscribers_delta_7d,
       a.youtube_subscribers - c.youtube_subscribers AS subscribers_delta_28d,
       a.youtube_total_views - b.youtube_total_views AS views_delta_7d,
       a.youtube_total_views - c.youtube_total_views AS views_delta_28d
FROM s a
LEFT JOIN s b ON a.agency = b.agency AND a.artist_name = b.artist_name AND b.date = a.date - 7
LEFT JOIN s c ON a.agency = c.agency AND a.artist_name = c.artist_name AND c.date = a.date - 28"""

ARTIST_WEEKLY_GROWTH_SQL = f"""
WITH s AS ({SNAPSHOT_UPSERT_SQL}),
j AS (SELECT a.date, a.agency, a.artist_name, a.youtube_subscribers, a.youtube_total_views,
             a.youtube_total_views - b.youtube_total_views AS this_week,
             b.youtube_total_views - c.youtube_total_views AS last_week
      FROM s a
      LEFT JOIN s b ON a.agency = b.agency AND a.artist_name = b.artist_name AND b.date = a.date - 7
      LEFT JOIN s c ON a.agency = c.agency AND a.artist_name = c.artist_name AND c.date = a.date - 14)
SELECT date, agency, artist_name, this_week AS views_this_week, last_week AS views_last_week,
       CASE WHEN last_week <> 0 THEN this_week::DOUBLE / last_week - 1 END AS weekly_growth,
       CASE WHEN youtube_subscribers <> 0 THEN youtube_total_views::DOUBLE / youtube_subscribers END
         AS views_per_subscriber
FROM j"""

AGENCY_POWER_DAILY_SQL = f"""
SELECT date, agency, count(*) AS artist_count, sum(youtube_subscribers)::BIGINT AS youtube_subscribers,
       sum(youtube_total_views)::BIGINT AS youtube_total_views,
       sum(coalesce(wikipedia_pv_ja, 0) + coalesce(wikipedia_pv_en, 0))::BIGINT AS wikipedia_pv
FROM ({SNAPSHOT_UPSERT_SQL}) GROUP BY date, agency"""

AGENCY_LEADERBOARD_SQL = f"""
WITH s AS ({SNAPSHOT_UPSERT_SQL}), l AS (SELECT * FROM s WHERE date = (SELECT max(date) FROM s)),
g AS (SELECT agency, count(*) AS artist_count, coalesce(sum(youtube_subscribers), 0)::BIGINT AS youtube_subscribers,
             coalesce(sum(youtube_total_views), 0)::BIGINT AS youtube_total_views FROM l GROUP BY agency),
lg AS (SELECT {_c('agency')} AS agency, max({_c('logo_url')}) AS logo_url FROM agency_logos
       WHERE {_c('agency')} IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY youtube_subscribers DESC, g.agency) AS INTEGER) AS rank, g.agency,
       artist_count, youtube_subscribers, youtube_total_views, logo_url
FROM g LEFT JOIN lg USING (agency)"""

ARTIST_LEADERBOARD_SQL = f"""
WITH s AS ({SNAPSHOT_UPSERT_SQL}), l AS (SELECT * FROM s WHERE date = (SELECT max(date) FROM s)),
im AS (SELECT {_c('artist_name_en')} AS artist_name, min({_c('image_url')}) AS img FROM artist_roster
       WHERE {_c('artist_name_en')} IS NOT NULL AND {_c('image_url')} IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY coalesce(youtube_subscribers, 0) DESC, agency, artist_name) AS INTEGER)
         AS rank, agency, sub_agency, artist_name, coalesce(youtube_subscribers, 0) AS youtube_subscribers,
       coalesce(youtube_total_views, 0) AS youtube_total_views, coalesce(img, youtube_channel_thumbnail) AS image_url
FROM l LEFT JOIN im USING (artist_name)"""

POOL_MEMBERS_SQL = f"""
SELECT {_c('artist_name_en')} AS artist_name, max({_c('sub_agency')}) AS sub_agency
FROM artist_roster
WHERE {_c('agency')} = 'OTHER' AND {_c('artist_name_en')} IS NOT NULL AND NOT starts_with({_c('artist_name_en')}, '(')
GROUP BY 1"""

UNRESOLVED_ARTISTS_SQL = f"""
WITH r AS (SELECT {_c('agency')} AS agency, {_c('artist_name_en')} AS artist_name_en,
                  {_c('apple_artist_id')} AS apple, {_c('youtube_channel_id')} AS youtube FROM artist_roster),
g AS (SELECT agency, artist_name_en, count(apple) AS n_apple, count(youtube) AS n_yt FROM r
      WHERE artist_name_en IS NOT NULL AND NOT starts_with(artist_name_en, '(') GROUP BY ALL)
SELECT agency, artist_name_en, 'apple' AS platform FROM g WHERE n_apple = 0
UNION ALL SELECT agency, artist_name_en, 'youtube' FROM g WHERE n_yt = 0"""

AGENCY_LOGO_BACKFILL_SQL = f"""
WITH lg AS (SELECT {_c('agency')} AS agency, {_c('logo_url')} AS logo_url, {_c('source')} AS source,
                   {_c('notes')} AS notes FROM agency_logos WHERE {_c('agency')} IS NOT NULL),
u AS (SELECT DISTINCT {_c('agency')} AS agency FROM artist_roster WHERE {_c('agency')} IS NOT NULL),
a AS (SELECT agency FROM lg UNION SELECT agency FROM u UNION SELECT 'OTHER')
SELECT a.agency, lg.logo_url, lg.source, lg.notes, u.agency IS NOT NULL AS in_roster
FROM a LEFT JOIN lg USING (agency) LEFT JOIN u USING (agency)"""

TRACK_MASTER_COVERAGE_SQL = f"""
WITH m AS (SELECT {_c('track_id')} AS track_id, coalesce({_c('platforms')}, '') AS platforms,
                  {_c('youtube_video_id')} IS NOT NULL AS v, {_c('artwork_url')} IS NOT NULL AS a,
                  ({_c('status')} IS NULL OR lower({_c('status')}) = 'active') AS act FROM track_master),
p AS (SELECT {_c('unnest(string_split(platforms, \'|\'))')} AS platform, track_id, v, a, act FROM m),
b AS (SELECT * FROM p WHERE platform IS NOT NULL UNION ALL SELECT 'all', track_id, v, a, act FROM m)
SELECT platform, count(DISTINCT track_id) AS tracks, count(DISTINCT track_id) FILTER (WHERE v) AS with_video,
       count(DISTINCT track_id) FILTER (WHERE a) AS with_artwork,
       count(DISTINCT track_id) FILTER (WHERE act) AS active
FROM b GROUP BY platform"""

OBSERVED_ROWS = f"""
SELECT 'apple' AS platform, date, loaded_at, {_c('apple_artist_id')} AS artist_id, {_c('apple_track_id')} AS track_id,
       {_c('artist_name_local')} AS artist_name_local, {_c('artist_name_master')} AS artist_name_master,
       {_c('track_name')} AS track_name FROM feed_chart
UNION ALL
SELECT 'line', date, loaded_at, {_c('line_artist_id')}, {_c('line_track_id')}, {_c('artist_name_local')},
       {_c('artist_name_master')}, {_c('track_name')} FROM daily_chart
UNION ALL
SELECT 'spaceshower', TRY_CAST(replace({_c('chart_date')}, '/', '-') AS DATE), NULL, {_c('spaceshower_artist_id')},
       {_c('spaceshower_song_id')}, {_c('artist_name_local')}, {_c('artist_name_master')}, {_c('track_name')}
FROM weekly_chart"""


OBSERVED_ARTIST_IDS_SQL = f"""
WITH o AS ({OBSERVED_ROWS})
SELECT platform, artist_id AS external_artist_id, min(date) AS first_seen, max(date) AS last_seen,
       arg_max(artist_name_local, struct_pack(d := date, l := loaded_at, v := artist_name_local))
         FILTER (WHERE artist_name_local IS NOT NULL) AS observed_name,
       arg_max(artist_name_master, struct_pack(d := date, l := loaded_at, v := artist_name_master))
         FILTER (WHERE artist_name_master IS NOT NULL) AS chart_artist_name
FROM o WHERE artist_id IS NOT NULL GROUP BY platform, artist_id"""

OBSERVED_TRACK_IDS_SQL = f"""
WITH o AS ({OBSERVED_ROWS})
SELECT platform, track_id AS external_track_id, min(date) AS first_seen, max(date) AS last_seen,
       arg_max(track_name, struct_pack(d := date, l := loaded_at, v := track_name))
         FILTER (WHERE track_name IS NOT NULL) AS observed_track_name,
       arg_max(artist_name_local, struct_pack(d := date, l := loaded_at, v := artist_name_local))
         FILTER (WHERE artist_name_local IS NOT NULL) AS observed_artist_name,
       arg_max(artist_name_master, struct_pack(d := date, l := loaded_at, v := artist_name_master))
         FILTER (WHERE artist_name_master IS NOT NULL) AS chart_artist_name,
       arg_max(artist_id, struct_pack(d := date, l := loaded_at, v := artist_id))
         FILTER (WHERE artist_id IS NOT NULL) AS external_artist_id
FROM o WHERE track_id IS NOT NULL GROUP BY platform, track_id"""

_EX = (r"(?i)(live|concert|tour|behind\s*the\s*scenes|making|interview|vlog|episode|ep\.?\s*\d|radio|podcast|"
       r"reaction|highlights?|full\s*album|dance\s*practice|choreography\s*practice|scheduled|countdown|unboxing|"
       r"fan\s*cam|직캠)")
_MV = r"(?i)(m/?v|music\s*video|official\s*(mv|video|audio)?|뮤직\s*비디오|공식)"

VIDEO_UPSERT_SQL = f"""
WITH t AS (
  SELECT date, {_c('agency')} AS agency, {_c('sub_agency')} AS sub_agency, {_c('artist_name')} AS artist_name,
         {_c('youtube_channel_id')} AS youtube_channel_id, {_c('selection')} AS selection, rank,
         {_c('video_id')} AS video_id, {_c('title')} AS title, {_c('url')} AS url,
         {_c('published_at')} AS published_at, view_count, like_count, comment_count,
         {_c('thumbnail_url')} AS thumbnail_url, duration_sec, {_c('category_id')} AS category_id, loaded_at
  FROM video_selections),
r AS (SELECT *, row_number() OVER (PARTITION BY date, video_id, selection
        ORDER BY loaded_at DESC NULLS LAST, rank ASC NULLS LAST, view_count DESC NULLS LAST,
                 agency DESC NULLS LAST, sub_agency DESC NULLS LAST, artist_name DESC NULLS LAST,
                 youtube_channel_id DESC NULLS LAST, title DESC NULLS LAST, url DESC NULLS LAST,
                 published_at DESC NULLS LAST, like_count DESC NULLS LAST, comment_count DESC NULLS LAST,
                 thumbnail_url DESC NULLS LAST, duration_sec DESC NULLS LAST, category_id DESC NULLS LAST) AS rn
      FROM t WHERE date IS NOT NULL AND video_id IS NOT NULL AND selection IS NOT NULL)
SELECT date, agency, sub_agency, artist_name, youtube_channel_id, selection, rank, video_id, title, url,
       published_at, view_count, like_count, comment_count, thumbnail_url, duration_sec, category_id, loaded_at
FROM r WHERE rn = 1"""

VIDEO_SNAPSHOT = f"""
SELECT * REPLACE (coalesce(view_count, 0) AS view_count, coalesce(like_count, 0) AS like_count,
                  coalesce(comment_count, 0) AS comment_count)
FROM ({VIDEO_UPSERT_SQL}) v
WHERE date = (SELECT max(date) FROM ({VIDEO_UPSERT_SQL}) WHERE date <= DATE '{{as_of}}')"""

_SEL_ORDER = "CASE selection WHEN 'hot_mv' THEN 0 WHEN 'recent' THEN 1 WHEN 'top_views' THEN 2 ELSE 3 END"

MUSIC_VIDEO_CANDIDATES_SQL = f"""
WITH s AS ({VIDEO_SNAPSHOT}),
o AS (SELECT *, row_number() OVER (PARTITION BY video_id ORDER BY {_SEL_ORDER}) AS rn FROM s)
SELECT video_id, artist_name, title, duration_sec, category_id, coalesce(regexp_matches(title, '{_MV}'), FALSE) AS mv_title
FROM o
WHERE rn = 1 AND duration_sec BETWEEN 1 AND 600 AND NOT coalesce(regexp_matches(title, '{_EX}'), FALSE)
  AND (category_id IS NULL OR category_id = '10' OR coalesce(regexp_matches(title, '{_MV}'), FALSE))"""

MOST_VIEWED_VIDEOS_SQL = f"""
WITH s AS ({VIDEO_SNAPSHOT}),
o AS (SELECT *, row_number() OVER (PARTITION BY video_id ORDER BY view_count DESC, {_SEL_ORDER}) AS rn FROM s),
b AS (SELECT * FROM o WHERE rn = 1)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY view_count DESC, video_id) AS INTEGER) AS rank, video_id, title,
         artist_name, coalesce(agency, 'OTHER') AS agency, view_count, like_count, comment_count, selection
  FROM b) WHERE rank <= 200"""

TRENDING_VIDEOS_SQL = f"""
WITH s AS ({VIDEO_SNAPSHOT}),
p AS (SELECT * FROM s WHERE NOT EXISTS (SELECT 1 FROM s WHERE selection = 'hot_mv') OR selection = 'hot_mv'),
a AS (SELECT *, CAST(coalesce(greatest(date - TRY_CAST(substr(published_at, 1, 10) AS DATE), 0), 14) AS INTEGER)
                  AS age_days FROM p),
h AS (SELECT *, {_round('view_count / (age_days + 7.0)', 2)} AS hot_score,
             {_round('view_count / (age_days + 1.0)', 1)} AS views_per_day FROM a),
o AS (SELECT *, row_number() OVER (PARTITION BY video_id ORDER BY {_SEL_ORDER}, hot_score DESC) AS rn FROM h)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY hot_score DESC, view_count DESC, video_id) AS INTEGER) AS rank, video_id,
         title, artist_name, coalesce(agency, 'OTHER') AS agency, view_count, like_count, comment_count, selection,
         age_days, hot_score, views_per_day
  FROM o WHERE rn = 1) WHERE rank <= 80"""

PRICE_UPSERT_SQL = f"""
WITH t AS (
  SELECT date, trade_date, {_c('agency')} AS agency, {_c('ticker')} AS ticker, {_c('market')} AS market,
         {_c('exchange')} AS exchange, {_c('yahoo_symbol')} AS yahoo_symbol, {_c('currency')} AS currency,
         open, high, low, close, volume, loaded_at FROM share_prices),
r AS (SELECT *, row_number() OVER (PARTITION BY date, agency
        ORDER BY loaded_at DESC NULLS LAST, volume DESC NULLS LAST, trade_date DESC NULLS LAST,
                 ticker DESC NULLS LAST, market DESC NULLS LAST, exchange DESC NULLS LAST,
                 yahoo_symbol DESC NULLS LAST, currency DESC NULLS LAST, open DESC NULLS LAST,
                 high DESC NULLS LAST, low DESC NULLS LAST, close DESC NULLS LAST) AS rn
      FROM t WHERE date IS NOT NULL AND agency IS NOT NULL)
SELECT date, trade_date, agency, ticker, market, exchange, yahoo_symbol, currency, open, high, low, close, volume,
       loaded_at
FROM r WHERE rn = 1"""


SCORING_ENTRIES = f"""
SELECT * FROM ({CHART_RANK_POINTS_SQL})
WHERE artist_name IS NOT NULL AND track_name IS NOT NULL AND (
  (label IN ('apple_jp', 'apple_kr', 'line') AND date BETWEEN DATE '{{as_of}}' - {{days}} + 1 AND DATE '{{as_of}}')
  OR (label = 'spaceshower' AND date IN (
      SELECT chart_date FROM (SELECT DISTINCT chart_date FROM ({WEEKLY_CURRENT})
                              WHERE chart_date IS NOT NULL AND chart_date <= DATE '{{as_of}}')
      ORDER BY chart_date DESC LIMIT 2)))"""

_MOMENTUM = f"""
SELECT r.track_id, sum(e.points)::BIGINT AS chart_points, list_sort(list_distinct(list(e.label))) AS platforms,
       CAST(count(DISTINCT e.label) AS INTEGER) AS platforms_hit,
       CAST(count(*) FILTER (WHERE e.label = 'line' AND e.is_new) AS INTEGER) AS is_new_hits,
       coalesce(sum(e.rank_variation) FILTER (WHERE e.label = 'line' AND e.rank_variation > 0), 0)::BIGINT AS rank_up
FROM ({SCORING_ENTRIES}) e JOIN ({CHART_TRACK_RESOLUTION_SQL}) r USING (artist_name, track_name)
GROUP BY r.track_id"""

TRACK_MOMENTUM_SQL = _MOMENTUM.replace("{days}", "7")

_MASTER_NAMES = f"""
SELECT {_c('track_id')} AS track_id, {_c('agency')} AS agency, {_c('sub_agency')} AS sub_agency,
       {_c('artist_name_en')} AS artist_name_en, {_c('track_name')} AS track_name,
       {_c('youtube_video_id')} AS youtube_video_id, {_key('track_name')} AS m_title_key
FROM track_master WHERE {_c('status')} IS NULL OR lower({_c('status')}) = 'active'"""

TRACK_VIDEO_STATS_SQL = f"""
WITH s AS ({VIDEO_SNAPSHOT}), m AS ({_MASTER_NAMES}),
v AS (SELECT DISTINCT video_id, artist_name, {_key('title')} AS vkey FROM s),
c AS (SELECT v.video_id, m.track_id, 0 AS rule, m.agency, m.artist_name_en, m.track_name
      FROM v JOIN m ON m.youtube_video_id = v.video_id
      UNION ALL
      SELECT v.video_id, m.track_id, 1, m.agency, m.artist_name_en, m.track_name
      FROM v JOIN m ON m.artist_name_en = v.artist_name AND m.m_title_key <> '' AND contains(v.vkey, m.m_title_key)),
a AS (SELECT video_id, track_id FROM (
        SELECT *, row_number() OVER (PARTITION BY video_id ORDER BY rule, agency NULLS FIRST,
               artist_name_en NULLS FIRST, track_name NULLS FIRST, track_id) AS rn FROM c) WHERE rn = 1),
j AS (SELECT a.track_id, s.video_id, s.view_count, s.like_count, s.comment_count FROM s JOIN a USING (video_id))
SELECT track_id, video_id AS youtube_video_id, view_count AS youtube_views, like_count AS youtube_likes,
       comment_count AS youtube_comments
FROM (SELECT *, row_number() OVER (PARTITION BY track_id ORDER BY view_count DESC, video_id, like_count DESC,
                                   comment_count DESC) AS rn FROM j)
WHERE rn = 1"""

TOP_SONGS_SQL = f"""
WITH mom AS ({TRACK_MOMENTUM_SQL}), m AS ({_MASTER_NAMES}), vs AS ({TRACK_VIDEO_STATS_SQL}),
cand AS (SELECT track_id FROM mom UNION SELECT track_id FROM m),
c AS (SELECT cand.track_id, coalesce(mom.chart_points, 0) AS cp, coalesce(mom.platforms, []) AS platforms,
             coalesce(mom.platforms_hit, 0) AS platforms_hit, m.artist_name_en, m.track_name, m.agency, m.sub_agency,
             vs.youtube_views, vs.youtube_video_id
      FROM cand LEFT JOIN mom USING (track_id) LEFT JOIN m USING (track_id) LEFT JOIN vs USING (track_id)),
b AS (SELECT min(cp) AS clo, max(cp) AS chi, min(ln(1 + youtube_views)) FILTER (WHERE youtube_views > 0) AS ylo,
             max(ln(1 + youtube_views)) FILTER (WHERE youtube_views > 0) AS yhi,
             coalesce(bool_or(youtube_views > 0), FALSE) AS anyv FROM c),
n AS (SELECT c.*, b.anyv,
             CASE WHEN chi = clo THEN 0.0 ELSE (cp - clo)::DOUBLE / (chi - clo) END AS cn,
             CASE WHEN youtube_views > 0 THEN
                  CASE WHEN yhi = ylo THEN 0.0 ELSE (ln(1 + youtube_views) - ylo) / (yhi - ylo) END
                  ELSE 0.0 END AS yn
      FROM c, b),
t AS (SELECT *, CASE WHEN anyv THEN {_round('0.7 * cn + 0.3 * yn', 6)} ELSE {_round('cn', 6)} END AS score
      FROM n WHERE NOT (cp <= 0 AND yn <= 0))
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY score DESC, cp DESC, artist_name_en NULLS FIRST, track_name NULLS FIRST,
                                 track_id) AS INTEGER) AS rank,
         track_id, artist_name_en, track_name, agency, sub_agency, score, {_round('cp', 1)} AS chart_points,
         {_round('cn', 4)} AS chart_norm, youtube_views, CASE WHEN anyv THEN {_round('yn', 4)} END AS youtube_norm,
         platforms_hit, array_to_string(platforms, '|') AS platforms, youtube_video_id
  FROM t) WHERE rank <= 20"""

_HOT_PREV_ENTRIES = SCORING_ENTRIES.replace(
    "date BETWEEN DATE '{as_of}' - {days} + 1 AND DATE '{as_of}'",
    "date BETWEEN DATE '{as_of}' - 5 AND DATE '{as_of}' - 3")
_HOT_PREV = _MOMENTUM.replace(SCORING_ENTRIES, _HOT_PREV_ENTRIES)

HOT_SONGS_SQL = f"""
WITH r AS ({_MOMENTUM.replace("{days}", "3")}), p AS ({_HOT_PREV}), m AS ({_MASTER_NAMES}),
vs AS ({TRACK_VIDEO_STATS_SQL}),
c AS (SELECT coalesce(r.track_id, p.track_id) AS track_id, coalesce(r.chart_points, 0) AS recent,
             coalesce(p.chart_points, 0) AS prev, coalesce(r.is_new_hits, 0) AS is_new_hits,
             coalesce(r.rank_up, 0) AS rank_up, coalesce(r.platforms, []) AS platforms,
             coalesce(r.platforms_hit, 0) AS platforms_hit
      FROM r FULL OUTER JOIN p ON r.track_id = p.track_id),
d AS (SELECT c.*, recent - prev AS delta, recent - prev + 20 * is_new_hits + least(rank_up, 50) AS raw,
             m.artist_name_en, m.track_name, m.agency, m.sub_agency, vs.youtube_views, vs.youtube_likes,
             vs.youtube_comments, vs.youtube_video_id,
             CASE WHEN vs.youtube_video_id IS NOT NULL THEN
                  ln(1 + vs.youtube_likes + 2 * vs.youtube_comments)
                  + 0.1 * ln(1 + CASE WHEN vs.youtube_views = 0 THEN 1 ELSE vs.youtube_views END) END AS eng
      FROM c LEFT JOIN m USING (track_id) LEFT JOIN vs USING (track_id)),
b AS (SELECT min(raw) AS rlo, max(raw) AS rhi, min(eng) AS elo, max(eng) AS ehi,
             coalesce(bool_or(youtube_video_id IS NOT NULL), FALSE) AS anyv FROM d),
n AS (SELECT d.*, b.anyv, CASE WHEN rhi = rlo THEN 0.0 ELSE (raw - rlo)::DOUBLE / (rhi - rlo) END AS rn_,
             CASE WHEN eng IS NULL OR ehi = elo THEN 0.0 ELSE (eng - elo) / (ehi - elo) END AS en
      FROM d, b),
t AS (SELECT *, CASE WHEN anyv THEN {_round('0.7 * rn_ + 0.3 * en', 6)} ELSE {_round('rn_', 6)} END AS score
      FROM n WHERE NOT (recent <= 0 AND delta <= 0 AND en <= 0))
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY score DESC, delta DESC, artist_name_en NULLS FIRST,
                                 track_name NULLS FIRST, track_id) AS INTEGER) AS rank,
         track_id, artist_name_en, track_name, agency, sub_agency, score, delta::DOUBLE AS chart_delta,
         recent::DOUBLE AS chart_recent, prev::DOUBLE AS chart_prev, is_new_hits, youtube_views, youtube_likes,
         youtube_comments, platforms_hit, array_to_string(platforms, '|') AS platforms, youtube_video_id
  FROM t) WHERE rank <= 20"""

STOREFRONT_TOP_TRACKS_SQL = f"""
WITH e AS (SELECT * FROM ({CHART_RANK_POINTS_SQL})
           WHERE starts_with(label, 'apple_') AND date BETWEEN DATE '{{as_of}}' - 6 AND DATE '{{as_of}}'),
g AS (SELECT chart_id AS country, external_track_id AS apple_track_id, sum(points)::BIGINT AS points,
             CAST(count(DISTINCT date) AS INTEGER) AS days_on_chart, min(rank) AS best_rank,
             arg_max_null(track_name, [epoch_us(date::TIMESTAMP), -rank]) AS track_name
      FROM e GROUP BY ALL),
l AS (SELECT chart_id AS country, external_track_id AS apple_track_id,
             arg_max_null(artist_name_local, [epoch_us(date::TIMESTAMP), -rank]) AS artist_name_local
      FROM (SELECT e.*, f.artist_name_local FROM e JOIN ({FEED_CURRENT}) f
            ON f.date = e.date AND f.country = e.chart_id AND f.rank = e.rank) GROUP BY ALL),
b AS (SELECT country, min(points) AS lo, max(points) AS hi FROM g GROUP BY country)
SELECT * FROM (
  SELECT g.country, CAST(row_number() OVER (PARTITION BY g.country ORDER BY points DESC, best_rank,
                                            g.apple_track_id NULLS FIRST) AS INTEGER) AS rank,
         g.apple_track_id, track_name, artist_name_local, points, days_on_chart, best_rank,
         {_round('CASE WHEN hi = lo THEN 0.0 ELSE (points - lo)::DOUBLE / (hi - lo) END', 6)} AS score
  FROM g JOIN b USING (country)
  LEFT JOIN l ON l.country = g.country AND l.apple_track_id IS NOT DISTINCT FROM g.apple_track_id)
WHERE rank <= 20"""

_POOL = f"""
SELECT {_c('artist_name_en')} AS artist_name, max({_c('sub_agency')}) AS sub_agency FROM artist_roster
WHERE {_c('agency')} = 'OTHER' AND {_c('artist_name_en')} IS NOT NULL AND NOT starts_with({_c('artist_name_en')}, '(')
GROUP BY 1"""

POOL_ARTIST_MOMENTUM_SQL = f"""
WITH e AS ({SCORING_ENTRIES.replace("{days}", "7")}),
a AS (SELECT artist_name, sum(points) AS pts, count(DISTINCT label) AS hits FROM e GROUP BY artist_name)
SELECT p.artist_name, coalesce(a.pts, 0)::BIGINT AS chart_momentum_raw, CAST(coalesce(a.hits, 0) AS INTEGER) AS platforms_hit
FROM ({_POOL}) p LEFT JOIN a USING (artist_name)"""

POOL_COMPOSITE_SCORE_SQL = f"""
WITH m AS ({POOL_ARTIST_MOMENTUM_SQL}), p AS ({_POOL}),
s AS (SELECT artist_name, youtube_subscribers FROM ({SNAPSHOT_UPSERT_SQL})
      WHERE date = DATE '{{as_of}}' AND agency = 'OTHER'),
j AS (SELECT m.*, p.sub_agency, s.youtube_subscribers, ln(1 + coalesce(s.youtube_subscribers, 0)) AS ls
      FROM m JOIN p USING (artist_name) LEFT JOIN s USING (artist_name)),
b AS (SELECT min(chart_momentum_raw) AS mlo, max(chart_momentum_raw) AS mhi, min(ls) AS slo, max(ls) AS shi,
             bool_or(coalesce(youtube_subscribers, 0) > 0) AS anys FROM j),
n AS (SELECT j.*, b.anys, CASE WHEN mhi = mlo THEN 0.0 ELSE (chart_momentum_raw - mlo)::DOUBLE / (mhi - mlo) END AS mn,
             CASE WHEN shi = slo THEN 0.0 ELSE (ls - slo) / (shi - slo) END AS sn FROM j, b),
t AS (SELECT *, CASE WHEN anys THEN {_round('0.7 * mn + 0.3 * sn', 6)} ELSE {_round('mn', 6)} END AS score FROM n)
SELECT CAST(row_number() OVER (ORDER BY score DESC, platforms_hit DESC, artist_name) AS INTEGER) AS rank,
       artist_name, sub_agency, score, {_round('chart_momentum_raw', 1)} AS chart_momentum_raw,
       {_round('mn', 4)} AS chart_momentum_norm, CASE WHEN anys THEN {_round('sn', 4)} END AS youtube_subs_norm,
       platforms_hit, youtube_subscribers
FROM t"""

VIDEO_COUNTER_DELTAS_SQL = f"""
WITH d AS (SELECT date, video_id, max(view_count) AS v, max(like_count) AS l, max(comment_count) AS c
           FROM ({VIDEO_UPSERT_SQL}) GROUP BY date, video_id)
SELECT a.date, a.video_id, a.v AS view_count, a.v - b.v AS views_delta_7d, a.v - c.v AS views_delta_28d,
       a.l - b.l AS likes_delta_7d, a.l - c.l AS likes_delta_28d, a.c - b.c AS comments_delta_7d,
       a.c - c.c AS comments_delta_28d
FROM d a LEFT JOIN d b ON b.video_id = a.video_id AND b.date = a.date - 7
LEFT JOIN d c ON c.video_id = a.video_id AND c.date = a.date - 28"""

VIDEO_ENGAGEMENT_RATES_SQL = f"""
SELECT date, video_id,
       CASE WHEN views_delta_7d <> 0 THEN likes_delta_7d::DOUBLE / views_delta_7d END AS like_rate_7d,
       CASE WHEN views_delta_7d <> 0 THEN comments_delta_7d::DOUBLE / views_delta_7d END AS comment_rate_7d,
       CASE WHEN views_delta_7d <> 0 THEN (likes_delta_7d + comments_delta_7d)::DOUBLE / views_delta_7d END
         AS engagement_rate_7d
FROM ({VIDEO_COUNTER_DELTAS_SQL})"""

THRESHOLD_ALERTS_SQL = f"""
WITH s AS (SELECT *, CASE WHEN wikipedia_pv_ja IS NULL AND wikipedia_pv_en IS NULL THEN NULL
                          ELSE coalesce(wikipedia_pv_ja, 0) + coalesce(wikipedia_pv_en, 0) END AS pv
           FROM ({SNAPSHOT_UPSERT_SQL})),
g AS (SELECT *, youtube_subscribers - lag(youtube_subscribers) OVER w AS growth,
             lag(youtube_subscribers) OVER w AS prev_subs FROM s
      WINDOW w AS (PARTITION BY agency, artist_name ORDER BY date)),
h AS (SELECT *, avg(growth) OVER w AS past_mean, count(growth) OVER w AS past_n,
             last_value(pv IGNORE NULLS) OVER w AS prev_pv FROM g
      WINDOW w AS (PARTITION BY agency, artist_name ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT date, agency, artist_name, 'milestone' AS alert,
       (floor(youtube_subscribers / 1000000) * 1000000)::BIGINT AS value
FROM h WHERE floor(youtube_subscribers / 1000000) > floor(prev_subs / 1000000)
UNION ALL
SELECT date, agency, artist_name, 'growth_spike', growth::BIGINT
FROM h WHERE growth > 0 AND past_n >= 1 AND past_mean > 0 AND growth >= 2 * past_mean
UNION ALL
SELECT date, agency, artist_name, 'pageview_surge', pv::BIGINT
FROM h WHERE pv IS NOT NULL AND prev_pv > 0 AND pv >= 3 * prev_pv"""

POWER_PRICE_CORRELATION_SQL = f"""
WITH p AS ({PRICE_UPSERT_SQL}),
c AS (SELECT agency, trade_date, close FROM (
        SELECT *, row_number() OVER (PARTITION BY agency, trade_date ORDER BY date DESC, loaded_at DESC NULLS LAST) AS rn
        FROM p WHERE trade_date IS NOT NULL) WHERE rn = 1),
w AS (SELECT date AS trade_date, agency, youtube_subscribers::DOUBLE AS power FROM ({AGENCY_POWER_DAILY_SQL})),
pr AS (SELECT c.agency, c.close, w.power FROM c JOIN w USING (agency, trade_date)
       WHERE w.power IS NOT NULL AND c.close IS NOT NULL),
st AS (SELECT agency, count(*) AS pairs, covar_pop(power, close) AS cv, stddev_pop(power) AS sp,
              stddev_pop(close) AS sc FROM pr GROUP BY agency)
SELECT a.agency, coalesce(st.pairs, 0)::BIGINT AS pairs,
       CASE WHEN st.pairs >= 2 AND sp > 0 AND sc > 0 THEN cv / (sp * sc) END AS correlation
FROM (SELECT DISTINCT agency FROM p) a LEFT JOIN st USING (agency)"""

COLLECTION_COMPLETENESS_SQL = f"""
WITH d AS (SELECT unnest(generate_series(DATE '{{start}}', DATE '{{as_of}}', INTERVAL 1 DAY))::DATE AS date),
s AS (SELECT date, count(*) AS snapshot_rows, count(youtube_subscribers) AS youtube_filled,
             count(wikipedia_pv_ja) AS wiki_ja_filled, count(wikipedia_pv_en) AS wiki_en_filled
      FROM ({SNAPSHOT_UPSERT_SQL}) GROUP BY date),
v AS (SELECT date, count(*) AS video_rows FROM ({VIDEO_UPSERT_SQL}) GROUP BY date),
f AS (SELECT date, count(*) AS feed_rows FROM ({FEED_CURRENT}) GROUP BY date),
l AS (SELECT date, count(*) AS daily_rows FROM ({DAILY_CHART_UPSERT_SQL}) GROUP BY date),
p AS (SELECT date, count(*) AS price_rows FROM ({PRICE_UPSERT_SQL}) GROUP BY date),
e AS (SELECT chart_date, count(*) AS n FROM ({WEEKLY_CURRENT}) WHERE chart_date IS NOT NULL GROUP BY chart_date),
w AS (SELECT d.date, max(e.chart_date) AS weekly_edition FROM d JOIN e ON e.chart_date <= d.date GROUP BY d.date)
SELECT d.date, snapshot_rows, youtube_filled, wiki_ja_filled, wiki_en_filled, video_rows, feed_rows, daily_rows,
       price_rows, w.weekly_edition, e.n AS weekly_rows
FROM d LEFT JOIN s USING (date) LEFT JOIN v USING (date) LEFT JOIN f USING (date) LEFT JOIN l USING (date)
LEFT JOIN p USING (date) LEFT JOIN w USING (date) LEFT JOIN e ON e.chart_date = w.weekly_edition"""

COLLECTION_ALERTS_SQL = f"""
WITH c AS ({COLLECTION_COMPLETENESS_SQL})
SELECT date, 'snapshot' AS signal FROM c WHERE coalesce(snapshot_rows, 0) = 0
UNION ALL SELECT date, 'feed_chart' FROM c WHERE coalesce(feed_rows, 0) = 0
UNION ALL SELECT date, 'daily_chart' FROM c WHERE coalesce(daily_rows, 0) = 0
UNION ALL SELECT date, 'youtube_empty' FROM c WHERE youtube_filled = 0 AND snapshot_rows > 0"""



ARTIST_STRENGTH_SCORE_SQL = f"""
WITH m AS (SELECT agency, artist_name, ln(1 + coalesce(youtube_subscribers, 0)) AS i1,
                  ln(1 + coalesce(youtube_total_views, 0)) AS i2, coalesce(subscribers_delta_7d, 0)::DOUBLE AS i3,
                  coalesce(views_delta_7d, 0)::DOUBLE AS i4
           FROM ({ARTIST_METRICS_7D_SQL}) WHERE date = DATE '{{as_of}}'),
b AS (SELECT min(i1) AS l1, max(i1) AS h1, min(i2) AS l2, max(i2) AS h2, min(i3) AS l3, max(i3) AS h3,
             min(i4) AS l4, max(i4) AS h4 FROM m),
n AS (SELECT agency, artist_name,
             ((CASE WHEN h1 = l1 THEN 0.0 ELSE (i1 - l1) / (h1 - l1) END)
              + (CASE WHEN h2 = l2 THEN 0.0 ELSE (i2 - l2) / (h2 - l2) END)) / 2 AS scale,
             ((CASE WHEN h3 = l3 THEN 0.0 ELSE (i3 - l3) / (h3 - l3) END)
              + (CASE WHEN h4 = l4 THEN 0.0 ELSE (i4 - l4) / (h4 - l4) END)) / 2 AS momentum
      FROM m, b),
t AS (SELECT *, {_round('0.5 * scale + 0.5 * momentum', 6)} AS strength FROM n)
SELECT CAST(row_number() OVER (ORDER BY strength DESC, agency, artist_name) AS INTEGER) AS rank, agency, artist_name,
       scale, momentum, strength
FROM t"""

AGENCY_STRENGTH_SCORE_SQL = f"""
WITH s AS (SELECT *, row_number() OVER (PARTITION BY agency ORDER BY strength DESC, artist_name) AS n
           FROM ({ARTIST_STRENGTH_SCORE_SQL})),
g AS (SELECT agency, count(*) AS artist_count, sum(strength) AS strength_total,
             sum(strength) FILTER (WHERE n <= 3) AS strength_top3 FROM s GROUP BY agency)
SELECT CAST(row_number() OVER (ORDER BY strength_total DESC, agency) AS INTEGER) AS rank, agency, artist_count,
       strength_total, strength_top3
FROM g"""

ARTIST_IMAGE_CHOICE_SQL = f"""
WITH names AS (SELECT DISTINCT {_c('artist_name_en')} AS artist_name_en FROM artist_roster
               WHERE {_c('artist_name_en')} IS NOT NULL),
ch AS (SELECT {_c('artist_name_master')} AS artist_name_en,
              arg_max({_c('artist_image_url')}, struct_pack(d := date, l := loaded_at, u := {_c('artist_image_url')}))
                AS url
       FROM daily_chart WHERE {_c('artist_name_master')} IS NOT NULL AND {_c('artist_image_url')} IS NOT NULL
       GROUP BY 1),
st AS (SELECT {_c('artist_name_en')} AS artist_name_en, min({_c('image_url')}) AS url FROM artist_roster
       WHERE {_c('image_url')} IS NOT NULL GROUP BY 1),
cn AS (SELECT {_c('artist_name')} AS artist_name_en,
              arg_max({_c('youtube_channel_thumbnail')},
                      struct_pack(d := date, l := loaded_at, u := {_c('youtube_channel_thumbnail')})) AS url
       FROM artist_snapshots WHERE {_c('artist_name')} IS NOT NULL AND {_c('youtube_channel_thumbnail')} IS NOT NULL
       GROUP BY 1)
SELECT n.artist_name_en, coalesce(ch.url, st.url, cn.url) AS image_url,
       CASE WHEN ch.url IS NOT NULL THEN 'chart' WHEN st.url IS NOT NULL THEN 'stored'
            WHEN cn.url IS NOT NULL THEN 'channel' END AS source
FROM names n LEFT JOIN ch USING (artist_name_en) LEFT JOIN st USING (artist_name_en)
LEFT JOIN cn USING (artist_name_en)"""

TRACK_ARTWORK_CHOICE_SQL = f"""
WITH cur AS ({FEED_CURRENT}),
fd AS (SELECT {_key('artist_name_master')} AS ak, {_key('track_name')} AS tk, country, rank, artwork_url FROM cur
       WHERE date = (SELECT max(date) FROM cur) AND artist_name_master IS NOT NULL AND artwork_url IS NOT NULL),
fp AS (SELECT ak, tk, artwork_url FROM (
         SELECT *, row_number() OVER (PARTITION BY ak, tk ORDER BY CASE WHEN country = 'jp' THEN 0 ELSE 1 END,
                country, rank IS NULL, CASE WHEN country = 'jp' THEN -rank ELSE rank END, artwork_url) AS rn FROM fd) WHERE rn = 1),
ln_ AS (SELECT {_key('artist_name_master')} AS ak, {_key('track_name')} AS tk,
               arg_max({_c('album_image_url')}, struct_pack(d := date, l := loaded_at, u := {_c('album_image_url')}))
                 AS url
        FROM daily_chart WHERE {_c('artist_name_master')} IS NOT NULL AND {_c('album_image_url')} IS NOT NULL
        GROUP BY 1, 2),
m AS (SELECT {_c('track_id')} AS track_id, {_c('artwork_url')} AS stored, {_key('artist_name_en')} AS ak,
             {_key('track_name')} AS tk FROM track_master)
SELECT m.track_id, coalesce(replace(fp.artwork_url, '100x100bb', '300x300bb'), m.stored, ln_.url) AS artwork_url,
       CASE WHEN fp.artwork_url IS NOT NULL THEN 'feed' WHEN m.stored IS NOT NULL THEN 'stored'
            WHEN ln_.url IS NOT NULL THEN 'line' END AS source
FROM m LEFT JOIN fp USING (ak, tk) LEFT JOIN ln_ USING (ak, tk)"""

TRACK_BEST_VIDEO_SQL = f"""
WITH s AS ({VIDEO_SNAPSHOT}), m AS ({_MASTER_NAMES}),
j AS (SELECT m.track_id, s.video_id, s.selection,
             (CASE WHEN contains(s.title, 'M/V') OR contains(s.title, 'MV') OR contains(s.title, 'Official')
                   THEN 1000000000000 ELSE 0 END + s.view_count
              - CASE s.selection WHEN 'hot_mv' THEN 0 WHEN 'top_views' THEN 1000000 WHEN 'recent' THEN 2000000
                                 ELSE 3000000 END
              - coalesce(s.rank, 99))::BIGINT AS score
      FROM s JOIN m ON s.artist_name = m.artist_name_en AND length(m.m_title_key) >= 3
                   AND contains({_key('s.title')}, m.m_title_key))
SELECT track_id, video_id AS youtube_video_id, score, selection FROM (
  SELECT *, row_number() OVER (PARTITION BY track_id ORDER BY score DESC, video_id DESC, selection DESC) AS rn FROM j)
WHERE rn = 1"""




def _usable(source: str, path: str) -> str:
    """Newest HTTP 200 response per (request_key, fetch_date) whose body is JSON with
    ``path`` present (ties: greater response_id)."""
    return f"""
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY request_key, fetch_date ORDER BY fetched_at DESC, response_id DESC) AS rn
  FROM landed_responses
  WHERE source = '{source}' AND http_status = 200 AND json_valid(body)
    AND json_type(json_extract(body, '{path}')) = 'ARRAY')
WHERE rn = 1"""


def _whole(x: str) -> str:
    return f"CASE WHEN regexp_full_match({_c(x)}, '[+-]?[0-9]+') THEN TRY_CAST({_c(x)} AS BIGINT) END"


UPLOADS_FLATTEN_SQL = f"""
WITH r AS ({_usable('uploads', '$.items')}),
l AS (SELECT request_key, fetch_date,
             list_filter(from_json(json_extract(body, '$.items'),
                         '[{{"contentDetails": {{"videoId": "VARCHAR", "videoPublishedAt": "VARCHAR"}},
                            "snippet": {{"title": "VARCHAR"}}}}]'),
                         lambda x: {_c('x.contentDetails.videoId')} IS NOT NULL) AS items FROM r),
u AS (SELECT request_key, fetch_date, unnest(items) AS it, unnest(generate_series(1, len(items))) AS pos
      FROM l WHERE len(items) > 0)
SELECT request_key AS playlist_id, fetch_date AS date, CAST(pos AS INTEGER) AS position,
       {_c('it.contentDetails.videoId')} AS video_id, {_c('it.contentDetails.videoPublishedAt')} AS published_at,
       {_c('it.snippet.title')} AS title
FROM u"""

CHANNEL_STATS_COLLECTION_SQL = f"""
WITH r AS ({_usable('channels', '$.items')}),
u AS (SELECT fetch_date, fetched_at, response_id, unnest(from_json(json_extract(body, '$.items'),
        '[{{"id": "VARCHAR", "snippet": {{"title": "VARCHAR", "thumbnails": {{"default": {{"url": "VARCHAR"}}}}}},
           "statistics": {{"subscriberCount": "VARCHAR", "viewCount": "VARCHAR", "videoCount": "VARCHAR"}},
           "contentDetails": {{"relatedPlaylists": {{"uploads": "VARCHAR"}}}}}}]')) AS i FROM r),
c AS (SELECT fetch_date AS date, {_c('i.id')} AS channel_id, fetched_at, response_id, {_c('i.snippet.title')} AS title,
             {_whole('i.statistics.subscriberCount')} AS subscribers, {_whole('i.statistics.viewCount')} AS views,
             {_whole('i.statistics.videoCount')} AS video_count,
             {_c('i.snippet.thumbnails.default.url')} AS thumbnail_url,
             {_c('i.contentDetails.relatedPlaylists.uploads')} AS uploads_playlist_id FROM u)
SELECT date, channel_id, title, subscribers, views, video_count, thumbnail_url, uploads_playlist_id FROM (
  SELECT *, row_number() OVER (PARTITION BY date, channel_id ORDER BY fetched_at DESC, response_id DESC) AS rn
  FROM c WHERE channel_id IS NOT NULL) WHERE rn = 1"""

WEEKLY_CHART_FLATTEN_SQL = f"""
WITH r AS ({_usable('weekly_chart', '$.ranking')}),
u AS (SELECT body, unnest(from_json(json_extract(body, '$.ranking'),
        '[{{"rank": "VARCHAR", "songId": "VARCHAR", "songTitle": "VARCHAR", "artistId": "VARCHAR",
           "artistName": "VARCHAR"}}]')) AS x FROM r)
SELECT TRY_CAST(replace({_c("json_extract_string(body, '$.date')")}, '/', '-') AS DATE) AS chart_date,
       CASE WHEN regexp_full_match({_c("json_extract_string(body, '$.prevHosoDate')")}, '[0-9]{{8}}')
            THEN TRY_STRPTIME({_c("json_extract_string(body, '$.prevHosoDate')")}, '%Y%m%d')::DATE END AS prev_chart_date,
       TRY_CAST(x.rank AS INTEGER) AS rank, {_c('x.songId')} AS spaceshower_song_id,
       {_c('x.songTitle')} AS track_name, {_c('x.artistId')} AS spaceshower_artist_id,
       {_c('x.artistName')} AS artist_name_local
FROM u"""

PAGEVIEW_WEEKLY_SUMS_SQL = f"""
WITH r AS ({_usable('pageviews', '$.items')}),
it AS (SELECT fetch_date AS date, split_part(request_key, ':', 1) AS lang,
              substr(request_key, strpos(request_key, ':') + 1) AS title,
              unnest(from_json(json_extract(body, '$.items'), '[{{"timestamp": "VARCHAR", "views": "VARCHAR"}}]')) AS i
       FROM r),
w AS (SELECT date, lang, title, sum({_whole('i.views')}) AS views FROM it
      WHERE TRY_STRPTIME(substr(i.timestamp, 1, 8), '%Y%m%d')::DATE BETWEEN date - 8 AND date - 2
        AND {_whole('i.views')} IS NOT NULL
      GROUP BY ALL),
a AS (SELECT DISTINCT coalesce({_c('agency')}, '') AS agency, {_c('artist_name_en')} AS artist_name,
             {_c('wikipedia_title_ja')} AS tja, {_c('wikipedia_title_en')} AS ten FROM artist_roster
      WHERE {_c('artist_name_en')} IS NOT NULL AND NOT starts_with({_c('artist_name_en')}, '(')),
t AS (SELECT DISTINCT agency, artist_name, 'ja' AS lang, tja AS title FROM a WHERE tja IS NOT NULL
      UNION SELECT DISTINCT agency, artist_name, 'en', ten FROM a WHERE ten IS NOT NULL),
s AS (SELECT w.date, t.agency, t.artist_name, sum(views) FILTER (WHERE t.lang = 'ja') AS ja,
             sum(views) FILTER (WHERE t.lang = 'en') AS en
      FROM t JOIN w ON w.lang = t.lang AND w.title = t.title GROUP BY ALL),
d AS (SELECT DISTINCT fetch_date AS date FROM landed_responses WHERE source = 'pageviews'),
g AS (SELECT DISTINCT d.date, a.agency, a.artist_name FROM d, a)
SELECT g.date, g.date - 8 AS period_start, g.date - 2 AS period_end, nullif(g.agency, '') AS agency, g.artist_name,
       s.ja::BIGINT AS wikipedia_pv_ja, s.en::BIGINT AS wikipedia_pv_en
FROM g LEFT JOIN s USING (date, agency, artist_name)"""



DAILY_CHART_FLATTEN_SQL = f"""
WITH r AS ({_usable('daily_chart', '$.response.result.chart.items.tracks')}),
u AS (SELECT request_key, fetch_date,
             replace({_c("json_extract_string(body, '$.response.result.chart.chartDate')")}, '/', '.') AS cd,
             unnest(from_json(json_extract(body, '$.response.result.chart.items.tracks'),
               '[{{"trackId": "VARCHAR", "trackTitle": "VARCHAR", "listenedCount": "VARCHAR", "likeCount": "VARCHAR",
                  "album": {{"imageUrl": "VARCHAR"}},
                  "artists": [{{"artistId": "VARCHAR", "artistName": "VARCHAR", "imageUrl": "VARCHAR"}}],
                  "rank": {{"currentRank": "VARCHAR", "rankVariation": "VARCHAR", "isNew": "VARCHAR",
                            "score": "VARCHAR"}}}}]')) AS t FROM r)
SELECT request_key AS chart_id, fetch_date AS date,
       coalesce(CASE WHEN regexp_full_match(cd, '[0-9]{{4}}\\.[0-9]{{1,2}}\\.[0-9]{{1,2}}')
                     THEN TRY_STRPTIME(cd, '%Y.%m.%d')::DATE END, fetch_date) AS chart_date,
       TRY_CAST(t.rank.currentRank AS INTEGER) AS rank, TRY_CAST(t.rank.rankVariation AS INTEGER) AS rank_variation,
       CASE lower(t.rank.isNew) WHEN 'true' THEN TRUE WHEN 'false' THEN FALSE END AS is_new,
       TRY_CAST(t.rank.score AS DOUBLE) AS score, {_c('t.trackTitle')} AS track_name, {_c('t.trackId')} AS line_track_id,
       {_c('t.artists[1].artistName')} AS artist_name_local, {_c('t.artists[1].artistId')} AS line_artist_id,
       {_c('t.artists[1].imageUrl')} AS artist_image_url, {_whole('t.listenedCount')} AS listened_count,
       {_whole('t.likeCount')} AS like_count, {_c('t.album.imageUrl')} AS album_image_url
FROM u"""

_DURATION = r"^PT(?:(\d+)H)?(?:(\d+)M)?(?:(\d+)S)?$"

VIDEO_DETAILS_COLLECTION_SQL = f"""
WITH r AS ({_usable('videos', '$.items')}),
u AS (SELECT fetch_date, fetched_at, response_id, unnest(from_json(json_extract(body, '$.items'),
        '[{{"id": "VARCHAR", "snippet": {{"title": "VARCHAR", "publishedAt": "VARCHAR", "categoryId": "VARCHAR",
           "thumbnails": {{"medium": {{"url": "VARCHAR"}}, "default": {{"url": "VARCHAR"}}}}}},
           "statistics": {{"viewCount": "VARCHAR", "likeCount": "VARCHAR", "commentCount": "VARCHAR"}},
           "contentDetails": {{"duration": "VARCHAR"}}}}]')) AS i FROM r),
c AS (SELECT fetch_date AS date, {_c('i.id')} AS video_id, fetched_at, response_id, {_c('i.snippet.title')} AS title,
             TRY_STRPTIME(substr({_c('i.snippet.publishedAt')}, 1, 10), '%Y-%m-%d')::DATE AS published_date,
             {_c('i.snippet.categoryId')} AS category_id, {_whole('i.statistics.viewCount')} AS view_count,
             {_whole('i.statistics.likeCount')} AS like_count, {_whole('i.statistics.commentCount')} AS comment_count,
             coalesce({_c('i.contentDetails.duration')}, '') AS dur,
             coalesce({_c('i.snippet.thumbnails.medium.url')}, {_c('i.snippet.thumbnails.default.url')}) AS thumbnail_url
      FROM u)
SELECT date, video_id, title, published_date, category_id, view_count, like_count, comment_count,
       CASE WHEN regexp_full_match(dur, '{_DURATION}') THEN CAST(
            coalesce(TRY_CAST(NULLIF(regexp_extract(dur, '{_DURATION}', 1), '') AS INTEGER), 0) * 3600
          + coalesce(TRY_CAST(NULLIF(regexp_extract(dur, '{_DURATION}', 2), '') AS INTEGER), 0) * 60
          + coalesce(TRY_CAST(NULLIF(regexp_extract(dur, '{_DURATION}', 3), '') AS INTEGER), 0) AS INTEGER) END
         AS duration_sec,
       thumbnail_url
FROM (SELECT *, row_number() OVER (PARTITION BY date, video_id ORDER BY fetched_at DESC, response_id DESC) AS rn
      FROM c WHERE video_id IS NOT NULL) WHERE rn = 1"""



FEED_CHART_COLLECTION_SQL = f"""
WITH r AS ({_usable('feed_chart', '$.feed.results')}),
u AS (SELECT fetch_date, request_key, json_extract_string(body, '$.feed.updated') AS upd,
             from_json(json_extract(body, '$.feed.results'),
               '[{{"id": "VARCHAR", "name": "VARCHAR", "artistId": "VARCHAR", "artistName": "VARCHAR",
                  "releaseDate": "VARCHAR", "artworkUrl100": "VARCHAR", "genres": [{{"genreId": "VARCHAR"}}]}}]') AS l
      FROM r),
e AS (SELECT fetch_date, request_key, upd, unnest(l) AS x, unnest(generate_series(1, len(l))) AS pos
      FROM u WHERE len(l) > 0),
ro AS (SELECT apple_artist_id, agency, sub_agency, artist_name_master FROM (
         SELECT {_c('apple_artist_id')} AS apple_artist_id, {_c('agency')} AS agency, {_c('sub_agency')} AS sub_agency,
                {_c('artist_name_en')} AS artist_name_master,
                row_number() OVER (PARTITION BY {_c('apple_artist_id')}
                  ORDER BY CASE WHEN {_c('source_file')} = 'other_agency_master.csv' THEN 0 ELSE 1 END,
                           {_c('artist_name_en')} DESC NULLS LAST, {_c('agency')} DESC NULLS LAST,
                           {_c('sub_agency')} DESC NULLS LAST) AS rn
         FROM artist_roster WHERE {_c('apple_artist_id')} IS NOT NULL) WHERE rn = 1)
SELECT e.fetch_date AS date, e.request_key AS country, CAST(e.pos AS INTEGER) AS rank, {_c('e.upd')} AS feed_updated,
       {_c('x.name')} AS track_name, {_c('x.artistName')} AS artist_name_local,
       {_c('x.artistId')} AS apple_artist_id, {_c('x.id')} AS apple_track_id, {_c('x.releaseDate')} AS release_date,
       replace({_c('x.artworkUrl100')}, '100x100bb', '300x300bb') AS artwork_url,
       coalesce(list_bool_or(list_transform(x.genres, lambda g: coalesce(g.genreId = '51', FALSE))), FALSE)
         AS is_kpop_genre,
       ro.agency, ro.sub_agency, ro.artist_name_master
FROM e LEFT JOIN ro ON ro.apple_artist_id = {_c('x.artistId')}"""

HOT_VIDEOS_PER_CHANNEL_SQL = f"""
WITH up AS ({UPLOADS_FLATTEN_SQL}), d AS ({VIDEO_DETAILS_COLLECTION_SQL}),
j AS (SELECT up.playlist_id, up.date, up.video_id, d.title, d.view_count,
             d.published_date, d.duration_sec, d.category_id
      FROM up JOIN d ON d.date = up.date AND d.video_id = up.video_id WHERE up.position BETWEEN 1 AND 50),
f AS (SELECT *, coalesce(regexp_matches(title, '{_MV}'), FALSE) AS mv FROM j
      WHERE duration_sec BETWEEN 1 AND 600 AND NOT coalesce(regexp_matches(title, '{_EX}'), FALSE)
        AND (category_id IS NULL OR category_id = '10' OR coalesce(regexp_matches(title, '{_MV}'), FALSE))),
v AS (SELECT *, CAST(coalesce(greatest(date - published_date, 0), 30) AS INTEGER) AS age_days FROM f),
s AS (SELECT *, coalesce(view_count, 0)::DOUBLE / (age_days + 7) * (CASE WHEN mv THEN 1.35 ELSE 1.0 END)
                * (CASE WHEN category_id = '10' THEN 1.15 ELSE 1.0 END) AS velocity FROM v)
SELECT * FROM (
  SELECT playlist_id, date, CAST(row_number() OVER (PARTITION BY playlist_id, date ORDER BY velocity DESC,
                                 published_date DESC NULLS LAST, video_id) AS INTEGER) AS rank,
         video_id, title, view_count, age_days, velocity
  FROM s) WHERE rank <= 10"""

VIDEO_LISTS_FROM_LANDED_SQL = f"""
WITH up AS ({UPLOADS_FLATTEN_SQL}), hot AS ({HOT_VIDEOS_PER_CHANNEL_SQL}), d AS ({VIDEO_DETAILS_COLLECTION_SQL}),
ch AS (SELECT uploads_playlist_id AS playlist_id, min(channel_id) AS youtube_channel_id
       FROM ({CHANNEL_STATS_COLLECTION_SQL}) WHERE uploads_playlist_id IS NOT NULL GROUP BY 1),
ro AS (SELECT youtube_channel_id, agency, sub_agency, artist_name FROM (
         SELECT {_c('youtube_channel_id')} AS youtube_channel_id, {_c('agency')} AS agency,
                {_c('sub_agency')} AS sub_agency, {_c('artist_name_en')} AS artist_name,
                row_number() OVER (PARTITION BY {_c('youtube_channel_id')}
                  ORDER BY {_c('artist_name_en')} NULLS LAST, {_c('agency')} NULLS FIRST,
                           {_c('sub_agency')} NULLS FIRST) AS rn
         FROM artist_roster WHERE {_c('youtube_channel_id')} IS NOT NULL) WHERE rn = 1),
l AS (SELECT playlist_id, date, 'recent' AS selection, position AS rank, video_id FROM up WHERE position <= 10
      UNION ALL SELECT playlist_id, date, 'hot_mv', rank, video_id FROM hot)
SELECT l.date, ro.agency, ro.sub_agency, ro.artist_name, ch.youtube_channel_id, l.selection,
       CAST(l.rank AS INTEGER) AS rank, l.video_id, d.title,
       'https://video.example-tube.test/watch?v=' || l.video_id AS url, d.published_date, d.view_count, d.like_count,
       d.comment_count, d.thumbnail_url, d.duration_sec, d.category_id
FROM l LEFT JOIN ch USING (playlist_id) LEFT JOIN ro ON ro.youtube_channel_id = ch.youtube_channel_id
LEFT JOIN d ON d.date = l.date AND d.video_id = l.video_id"""

SNAPSHOT_COLLECTION_SQL = f"""
WITH days AS (SELECT DISTINCT fetch_date AS date FROM landed_responses WHERE source = 'channels'),
a AS (SELECT {_c('agency')} AS agency, {_c('artist_name_en')} AS artist_name, max({_c('sub_agency')}) AS sub_agency,
             min({_c('youtube_channel_id')}) AS channel_id FROM artist_roster
      WHERE {_c('artist_name_en')} IS NOT NULL AND NOT starts_with({_c('artist_name_en')}, '(') GROUP BY 1, 2),
c AS ({CHANNEL_STATS_COLLECTION_SQL}), p AS ({PAGEVIEW_WEEKLY_SUMS_SQL})
SELECT days.date, a.agency, a.sub_agency, a.artist_name, c.subscribers AS youtube_subscribers,
       c.views AS youtube_total_views, c.video_count AS youtube_video_count,
       c.thumbnail_url AS youtube_channel_thumbnail,
       CASE WHEN dayofweek(days.date) = 1 THEN p.wikipedia_pv_ja END AS wikipedia_pv_ja,
       CASE WHEN dayofweek(days.date) = 1 THEN p.wikipedia_pv_en END AS wikipedia_pv_en
FROM days CROSS JOIN a
LEFT JOIN c ON c.date = days.date AND c.channel_id = a.channel_id
LEFT JOIN p ON p.date = days.date AND p.agency IS NOT DISTINCT FROM a.agency AND p.artist_name = a.artist_name"""


SONG_RANKINGS_DAILY_SQL = f"""
SELECT DATE '{{as_of}}' AS date, 'top' AS rank_type, rank, track_id, artist_name_en, track_name, agency, sub_agency,
       score, chart_points, CAST(NULL AS DOUBLE) AS chart_delta, youtube_views, platforms, youtube_video_id
FROM ({TOP_SONGS_SQL})
UNION ALL
SELECT DATE '{{as_of}}', 'hot', rank, track_id, artist_name_en, track_name, agency, sub_agency, score,
       CAST(NULL AS DOUBLE), chart_delta, youtube_views, platforms, youtube_video_id
FROM ({HOT_SONGS_SQL})"""

DIMENSION_REFRESH_SQL = f"""
SELECT {_c('agency')} AS agency, {_c('sub_agency')} AS sub_agency, {_c('artist_name_en')} AS artist_name_en,
       {_c('artist_name_ja')} AS artist_name_ja, {_c('youtube_channel_id')} AS youtube_channel_id,
       {_c('apple_artist_id')} AS apple_artist_id, {_c('wikipedia_title_ja')} AS wikipedia_title_ja,
       {_c('wikipedia_title_en')} AS wikipedia_title_en, upper({_c('status')}) AS status, {_c('notes')} AS notes,
       {_c('image_url')} AS image_url, {_c('source_file')} AS source_file
FROM artist_roster"""

_ROSTER_NAMES = f"""
SELECT {_c('artist_name_en')} AS name, max({_c('agency')}) AS agency, min({_c('source_file')}) AS source_file,
       {_key(_c('artist_name_en'))} AS name_key
FROM artist_roster WHERE {_c('artist_name_en')} IS NOT NULL GROUP BY 1"""

_MATCHES = f"""
WITH o AS ({OBSERVED_ARTIST_IDS_SQL}), n AS ({_ROSTER_NAMES}),
h AS (SELECT name_key, count(*) AS hits, min(name) AS only_name, list_sort(list(name)) AS all_names
      FROM n WHERE name_key <> '' GROUP BY name_key),
ids AS (SELECT {_c('apple_artist_id')} AS rid, min({_c('artist_name_en')}) AS id_name FROM artist_roster
        WHERE {_c('apple_artist_id')} IS NOT NULL AND {_c('artist_name_en')} IS NOT NULL GROUP BY 1),
k AS (SELECT o.*, {_key('o.observed_name')} AS ok_, {_key('o.chart_artist_name')} AS ck,
             CASE WHEN o.platform = 'apple' THEN ids.id_name END AS id_name
      FROM o LEFT JOIN ids ON ids.rid = o.external_artist_id),
j AS (SELECT k.*, h1.hits AS oh, h1.only_name AS oname, h1.all_names AS oall, h2.hits AS chh, h2.only_name AS cname
      FROM k LEFT JOIN h h1 ON h1.name_key = k.ok_ LEFT JOIN h h2 ON h2.name_key = k.ck),
m AS (SELECT platform, external_artist_id, observed_name, first_seen, last_seen,
             CASE WHEN id_name IS NOT NULL THEN id_name WHEN ok_ <> '' AND oh = 1 THEN oname
                  WHEN ck <> '' AND chh = 1 THEN cname WHEN chart_artist_name IS NOT NULL THEN chart_artist_name
             END AS artist_name_en,
             CASE WHEN id_name IS NOT NULL OR (ok_ <> '' AND oh = 1) OR (ck <> '' AND chh = 1) THEN 'confirmed'
                  WHEN chart_artist_name IS NOT NULL THEN 'candidate' ELSE 'unmatched' END AS match_status,
             CASE WHEN id_name IS NOT NULL THEN 'apple_artist_id' WHEN ok_ <> '' AND oh = 1 THEN 'exact_name'
                  WHEN ck <> '' AND chh = 1 THEN 'chart_artist_name_master'
                  WHEN chart_artist_name IS NOT NULL THEN 'chart_artist_name_master_unverified'
                  WHEN ok_ = '' THEN 'empty_name'
                  WHEN oh > 1 THEN 'ambiguous:[' || chr(39) || array_to_string(oall, chr(39) || ', ' || chr(39))
                                   || chr(39) || ']'
                  ELSE 'no_master_match' END AS reason
      FROM j)
SELECT m.*, n.agency, n.source_file AS roster_file FROM m LEFT JOIN n ON n.name = m.artist_name_en"""

ARTIST_ID_MATCHING_SQL = f"""
SELECT platform, external_artist_id, artist_name_en, agency, match_status, reason, observed_name, first_seen, last_seen
FROM ({_MATCHES})"""

ARTIST_REVIEW_QUEUE_SQL = f"""
SELECT platform, external_artist_id, observed_name, artist_name_en AS suggested_artist_name_en,
       roster_file AS suggested_source_file, agency AS suggested_agency, match_status, first_seen, last_seen,
       reason AS notes
FROM ({_MATCHES})"""

ARTIST_REGISTRY_BUILD_SQL = f"""
SELECT platform, external_artist_id, artist_name_en,
       CASE WHEN match_status <> 'unmatched' THEN roster_file END AS source_file, match_status, observed_name,
       first_seen, last_seen, reason AS notes
FROM ({_MATCHES})"""


PRICE_COLLECTION_SQL = f"""
WITH r AS (SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY request_key, fetch_date ORDER BY fetched_at DESC, response_id DESC) AS rn
    FROM landed_responses
    WHERE source = 'quote' AND http_status = 200 AND json_valid(body)
      AND json_type(json_extract(body, '$.chart')) = 'OBJECT') WHERE rn = 1),
q AS (SELECT request_key AS yahoo_symbol, fetch_date AS date,
             coalesce(json_type(json_extract(body, '$.chart.error')), 'NULL') <> 'NULL'
               OR coalesce(json_array_length(json_extract(body, '$.chart.result')), 0) <= 0 AS failed,
             from_json(json_extract(body, '$.chart.result[0]'),
               '{{"meta": {{"currency": "VARCHAR", "regularMarketPrice": "DOUBLE"}}, "timestamp": ["BIGINT"],
                  "indicators": {{"quote": [{{"open": ["DOUBLE"], "high": ["DOUBLE"], "low": ["DOUBLE"],
                                             "close": ["DOUBLE"], "volume": ["BIGINT"]}}]}}}}') AS res
      FROM r),
b AS (SELECT *, res.indicators.quote[1] AS qt,
             list_filter(range(1, coalesce(len(res.timestamp), 0) + 1),
                         lambda i: res.timestamp[i] IS NOT NULL
                                   AND res.indicators.quote[1].close[i] IS NOT NULL)[-1] AS last
      FROM q WHERE NOT failed),
t AS (SELECT {_c('ticker')} AS ticker, min({_c('agency')}) AS agency FROM share_prices
      WHERE {_c('ticker')} IS NOT NULL AND {_c('agency')} IS NOT NULL GROUP BY 1)
SELECT b.date, t.agency, split_part(b.yahoo_symbol, '.', 1) AS ticker, b.yahoo_symbol,
       CASE WHEN last IS NOT NULL THEN DATE '1970-01-01' + CAST(floor(res.timestamp[last] / 86400) AS INTEGER)
            ELSE b.date END AS trade_date,
       coalesce({_c('res.meta.currency')}, 'KRW') AS currency,
       CASE WHEN last IS NOT NULL THEN qt.open[last] END AS open,
       CASE WHEN last IS NOT NULL THEN qt.high[last] END AS high,
       CASE WHEN last IS NOT NULL THEN qt.low[last] END AS low,
       CASE WHEN last IS NOT NULL THEN qt.close[last] ELSE res.meta.regularMarketPrice END AS close,
       CASE WHEN last IS NOT NULL THEN qt.volume[last] END AS volume
FROM b LEFT JOIN t ON t.ticker = split_part(b.yahoo_symbol, '.', 1)
WHERE last IS NOT NULL OR res.meta.regularMarketPrice IS NOT NULL"""


_SEED_ARTISTS = f"""
SELECT artist_name_en, agency, sub_agency FROM (
  SELECT {_c('artist_name_en')} AS artist_name_en, {_c('agency')} AS agency, {_c('sub_agency')} AS sub_agency,
         row_number() OVER (PARTITION BY {_c('artist_name_en')}
           ORDER BY CASE WHEN {_c('source_file')} = 'other_agency_master.csv' THEN 1 ELSE 0 END DESC,
                    {_c('agency')} DESC NULLS LAST, {_c('sub_agency')} DESC NULLS LAST) AS rn
  FROM artist_roster
  WHERE {_c('artist_name_en')} IS NOT NULL AND NOT starts_with({_c('artist_name_en')}, '('))
WHERE rn = 1"""


def _seed_chart(rows: str, reason: str) -> str:
    return f"""
SELECT a.agency, a.sub_agency, a.artist_name_en, c.track_name, CAST(NULL AS VARCHAR) AS release_date,
       CAST(NULL AS VARCHAR) AS youtube_video_id, '{reason}' AS selection_reason
FROM (SELECT DISTINCT artist_name_en, track_name FROM ({rows}) x
      WHERE date IN (SELECT DISTINCT date FROM ({rows}) y WHERE date IS NOT NULL ORDER BY date DESC LIMIT 3)
        AND track_name IS NOT NULL) c
JOIN ({_SEED_ARTISTS}) a USING (artist_name_en)"""


TRACK_SEED_SQL = f"""
WITH v AS (SELECT * FROM ({VIDEO_UPSERT_SQL}) WHERE date = (SELECT max(date) FROM ({VIDEO_UPSERT_SQL}))),
pv AS (SELECT artist_name, video_id,
              arg_max(struct_pack(title := title, published_at := published_at, view_count := view_count),
                      struct_pack(o := coalesce(view_count, -1), t := title)) AS b
       FROM v GROUP BY ALL),
tv AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY artist_name ORDER BY b.view_count DESC NULLS LAST,
                                                   video_id) AS rn FROM pv) WHERE rn <= 10)
SELECT a.agency, a.sub_agency, a.artist_name_en, tv.b.title AS track_name, substr(tv.b.published_at, 1, 10)
         AS release_date, tv.video_id AS youtube_video_id, 'youtube_top10' AS selection_reason
FROM tv JOIN ({_SEED_ARTISTS}) a ON a.artist_name_en = tv.artist_name
UNION ALL {_seed_chart(f"SELECT date, {_c('artist_name_master')} AS artist_name_en, {_c('track_name')} AS track_name FROM feed_chart", 'apple_chart')}
UNION ALL {_seed_chart(f"SELECT date, {_c('artist_name_master')} AS artist_name_en, {_c('track_name')} AS track_name FROM daily_chart", 'line_chart')}
UNION ALL {_seed_chart(f"SELECT chart_date AS date, artist_name_master AS artist_name_en, track_name FROM ({WEEKLY_CURRENT}) w", 'spaceshower_chart')}"""


CHART_REGISTRY_ENRICHMENT_SQL = f"""
WITH e AS (SELECT 'line' AS label, chart_id, date, rank, track_name, line_artist_id AS external_artist_id
           FROM ({DAILY_CHART_UPSERT_SQL})
           UNION ALL
           SELECT 'spaceshower', 'weekly', chart_date, rank, track_name, spaceshower_artist_id
           FROM ({WEEKLY_CURRENT}) WHERE chart_date IS NOT NULL),
reg AS (SELECT platform, external_artist_id, artist_name_en, match_status FROM ({ARTIST_REGISTRY_BUILD_SQL})
        WHERE match_status IN ('confirmed', 'candidate')),
n AS (SELECT {_c('artist_name_en')} AS name, max({_c('agency')}) AS agency, max({_c('sub_agency')}) AS sub_agency
      FROM artist_roster WHERE {_c('artist_name_en')} IS NOT NULL GROUP BY 1)
SELECT e.label, e.chart_id, e.date, e.rank, e.track_name, e.external_artist_id,
       reg.artist_name_en AS artist_name_master, coalesce(reg.match_status, 'unmatched') AS match_status,
       n.agency, n.sub_agency
FROM e LEFT JOIN reg ON reg.platform = e.label AND reg.external_artist_id = e.external_artist_id
LEFT JOIN n ON n.name = reg.artist_name_en"""


# Queries evaluated at a fixed as-of day take it as ``{as_of}``.
AS_OF_QUERIES = {"music_video_candidates", "most_viewed_videos", "trending_videos", "track_momentum",
                 "track_video_stats", "top_songs", "hot_songs", "storefront_top_tracks", "pool_artist_momentum",
                 "pool_composite_score", "collection_completeness", "collection_alerts", "artist_strength_score",
                 "agency_strength_score", "track_best_video", "song_rankings_daily"}

REFERENCE_SQL = {
    "snapshot_upsert": SNAPSHOT_UPSERT_SQL,
    "feed_chart_upsert": FEED_CHART_UPSERT_SQL,
    "daily_chart_upsert": DAILY_CHART_UPSERT_SQL,
    "video_upsert": VIDEO_UPSERT_SQL,
    "price_upsert": PRICE_UPSERT_SQL,
    "chart_rank_points": CHART_RANK_POINTS_SQL,
    "feed_chart_share": FEED_CHART_SHARE_SQL,
    "daily_chart_share": DAILY_CHART_SHARE_SQL,
    "weekly_chart_share": WEEKLY_CHART_SHARE_SQL,
    "feed_genre_share": FEED_GENRE_SHARE_SQL,
    "cross_country_rank_gap": CROSS_COUNTRY_RANK_GAP_SQL,
    "chart_track_keys": CHART_TRACK_KEYS_SQL,
    "chart_track_resolution": CHART_TRACK_RESOLUTION_SQL,
    "artist_snapshot_lag": ARTIST_SNAPSHOT_LAG_SQL,
    "artist_metrics_7d": ARTIST_METRICS_7D_SQL,
    "artist_counter_deltas": ARTIST_COUNTER_DELTAS_SQL,
    "artist_weekly_growth": ARTIST_WEEKLY_GROWTH_SQL,
    "agency_power_daily": AGENCY_POWER_DAILY_SQL,
    "agency_leaderboard": AGENCY_LEADERBOARD_SQL,
    "artist_leaderboard": ARTIST_LEADERBOARD_SQL,
    "pool_members": POOL_MEMBERS_SQL,
    "unresolved_artists": UNRESOLVED_ARTISTS_SQL,
    "agency_logo_backfill": AGENCY_LOGO_BACKFILL_SQL,
    "chart_careers": CHART_CAREERS_SQL,
    "track_master_coverage": TRACK_MASTER_COVERAGE_SQL,
    "observed_artist_ids": OBSERVED_ARTIST_IDS_SQL,
    "observed_track_ids": OBSERVED_TRACK_IDS_SQL,
    "music_video_candidates": MUSIC_VIDEO_CANDIDATES_SQL,
    "most_viewed_videos": MOST_VIEWED_VIDEOS_SQL,
    "trending_videos": TRENDING_VIDEOS_SQL,
    "track_momentum": TRACK_MOMENTUM_SQL,
    "track_video_stats": TRACK_VIDEO_STATS_SQL,
    "top_songs": TOP_SONGS_SQL,
    "hot_songs": HOT_SONGS_SQL,
    "storefront_top_tracks": STOREFRONT_TOP_TRACKS_SQL,
    "pool_artist_momentum": POOL_ARTIST_MOMENTUM_SQL,
    "pool_composite_score": POOL_COMPOSITE_SCORE_SQL,
    "video_counter_deltas": VIDEO_COUNTER_DELTAS_SQL,
    "video_engagement_rates": VIDEO_ENGAGEMENT_RATES_SQL,
    "threshold_alerts": THRESHOLD_ALERTS_SQL,
    "power_price_correlation": POWER_PRICE_CORRELATION_SQL,
    "collection_completeness": COLLECTION_COMPLETENESS_SQL,
    "collection_alerts": COLLECTION_ALERTS_SQL,
    "artist_strength_score": ARTIST_STRENGTH_SCORE_SQL,
    "agency_strength_score": AGENCY_STRENGTH_SCORE_SQL,
    "artist_image_choice": ARTIST_IMAGE_CHOICE_SQL,
    "track_artwork_choice": TRACK_ARTWORK_CHOICE_SQL,
    "track_best_video": TRACK_BEST_VIDEO_SQL,
    "uploads_flatten": UPLOADS_FLATTEN_SQL,
    "channel_stats_collection": CHANNEL_STATS_COLLECTION_SQL,
    "weekly_chart_flatten": WEEKLY_CHART_FLATTEN_SQL,
    "pageview_weekly_sums": PAGEVIEW_WEEKLY_SUMS_SQL,
    "daily_chart_flatten": DAILY_CHART_FLATTEN_SQL,
    "video_details_collection": VIDEO_DETAILS_COLLECTION_SQL,
    "feed_chart_collection": FEED_CHART_COLLECTION_SQL,
    "hot_videos_per_channel": HOT_VIDEOS_PER_CHANNEL_SQL,
    "video_lists_from_landed": VIDEO_LISTS_FROM_LANDED_SQL,
    "snapshot_collection": SNAPSHOT_COLLECTION_SQL,
    "song_rankings_daily": SONG_RANKINGS_DAILY_SQL,
    "dimension_refresh": DIMENSION_REFRESH_SQL,
    "artist_id_matching": ARTIST_ID_MATCHING_SQL,
    "artist_review_queue": ARTIST_REVIEW_QUEUE_SQL,
    "artist_registry_build": ARTIST_REGISTRY_BUILD_SQL,
    "price_collection": PRICE_COLLECTION_SQL,
    "track_seed": TRACK_SEED_SQL,
    "chart_registry_enrichment": CHART_REGISTRY_ENRICHMENT_SQL,
}


def reference_sql(as_of: str, start: str) -> dict[str, str]:
    """All reference SQL with the as-of day (and the first day of the calendar) filled in."""
    return {name: (sql.replace("{as_of}", as_of).replace("{start}", start) if name in AS_OF_QUERIES else sql)
            for name, sql in REFERENCE_SQL.items()}
