"""Identity: every rule of the matching cascade, and registries that a rerun on
their own output leaves unchanged."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from chartwise.operators import identity
from tests.helpers import rows_of

D = datetime.date
ROSTER = ("agency string, sub_agency string, artist_name_en string, artist_name_ja string, youtube_channel_id string, "
          "apple_artist_id string, wikipedia_title_ja string, wikipedia_title_en string, status string, "
          "notes string, image_url string, source_file string")


def roster(spark):
    # Made-up roster rows: two case variants of one name make its key ambiguous.
    rows = [("OTHER", "L1", "Nova Nine", None, None, "111", None, None, "ACTIVE", None, None, "a.csv"),
            ("OTHER", "L1", "Nova Nine", None, None, None, None, None, "ACTIVE", None, None, "b.csv"),
            ("KES", "L2", "Twin", None, None, None, None, None, "ACTIVE", None, None, "a.csv"),
            ("KES", "L2", "TWIN", None, None, None, None, None, "ACTIVE", None, None, "a.csv"),
            ("KES", "L2", "Chart Star", None, None, None, None, None, "", None, None, "a.csv")]
    return spark.createDataFrame(rows, ROSTER)


def observed(spark):
    rows = [("apple", "111", D(2026, 7, 1), D(2026, 8, 1), "anything", None),
            ("line", "L-1", D(2026, 7, 1), D(2026, 8, 1), "nova-nine", None),
            ("line", "L-2", D(2026, 7, 1), D(2026, 8, 1), "スター", "Chart Star"),
            ("line", "L-3", D(2026, 7, 1), D(2026, 8, 1), "スター", "Unknown Act"),
            ("line", "L-4", D(2026, 7, 1), D(2026, 8, 1), "ツイン", None),
            ("line", "L-5", D(2026, 7, 1), D(2026, 8, 1), "twin", None),
            ("line", "L-6", D(2026, 7, 1), D(2026, 8, 1), "Nobody", None)]
    return spark.createDataFrame(rows, "platform string, external_artist_id string, first_seen date, "
                                       "last_seen date, observed_name string, chart_artist_name string")


def test_every_cascade_rule(spark):
    got = {r["external_artist_id"]: (r["artist_name_en"], r["match_status"], r["reason"], r["agency"])
           for r in identity.artist_id_matching(observed(spark), roster(spark)).collect()}
    assert got["111"] == ("Nova Nine", "confirmed", "apple_artist_id", "OTHER")
    assert got["L-1"] == ("Nova Nine", "confirmed", "exact_name", "OTHER")
    assert got["L-2"] == ("Chart Star", "confirmed", "chart_artist_name_master", "KES")
    assert got["L-3"] == ("Unknown Act", "candidate", "chart_artist_name_master_unverified", None)
    assert got["L-4"] == (None, "unmatched", "empty_name", None)
    assert got["L-5"] == (None, "unmatched", "ambiguous:['TWIN', 'Twin']", None)
    assert got["L-6"] == (None, "unmatched", "no_master_match", None)


def test_artist_registry_rerun_is_a_fixed_point(spark):
    matches = identity.artist_id_matching(observed(spark), roster(spark))
    first = identity.merge_artist_registry(identity.empty_artist_registry(spark), matches)
    second = identity.merge_artist_registry(first, matches)
    assert rows_of(first) == rows_of(second)


def test_confirmed_rows_are_sticky(spark):
    matches = identity.artist_id_matching(observed(spark), roster(spark))
    stored = spark.createDataFrame(
        [("line", "L-6", "Nova Nine", "a.csv", "confirmed", "old", D(2026, 6, 1), D(2026, 6, 2), "manual"),
         ("line", "L-9", "Gone", None, "candidate", "gone", D(2026, 6, 1), D(2026, 6, 2), "old")],
        "platform string, external_artist_id string, artist_name_en string, source_file string, "
        "match_status string, observed_name string, first_seen date, last_seen date, notes string")
    merged = {r["external_artist_id"]: r for r in identity.merge_artist_registry(stored, matches).collect()}
    kept = merged["L-6"]
    assert (kept["artist_name_en"], kept["match_status"], kept["observed_name"]) == ("Nova Nine", "confirmed", "Nobody")
    assert (kept["first_seen"], kept["last_seen"]) == (D(2026, 6, 1), D(2026, 8, 1))
    assert merged["L-9"]["match_status"] == "candidate"


def test_latest_charted_names_go_by_day_then_load(spark):
    def rows(schema, *values):
        return spark.createDataFrame([tuple(v) for v in values], schema)

    # Names and IDs are made up for the test.
    feed = rows("date string, loaded_at string, apple_artist_id string, apple_track_id string, artist_name_local string, "
                "artist_name_master string, track_name string",
                ("2026-08-02", "2026-08-02 10:00:00.000001", " 7 ", "1", "Early", None, "Song"),
                ("2026-08-02", "2026-08-02 10:00:00.000002", "7", "1", "Late ", None, "Song"),
                ("2026-08-01", "2026-08-09 10:00:00", "7", "1", "Loaded last", "NAME", "Song B"),
                ("2026-08-03", None, "7", "1", " ", None, None),
                ("2026-08-04", None, " ", "2", "No artist ID", None, "Other"))
    feed = feed.withColumns({"date": F.col("date").cast("date"), "loaded_at": F.col("loaded_at").cast("timestamp")})
    daily = rows("date date, loaded_at timestamp, line_artist_id string, line_track_id string, artist_name_local string, "
                 "artist_name_master string, track_name string")
    weekly = rows("chart_date string, spaceshower_artist_id string, spaceshower_song_id string, artist_name_local string, "
                  "artist_name_master string, track_name string", ("someday", "9", "9", "Undated", None, "Song"), ("2026/08/07", "9", "9", "Dated", None, "Song"))
    artists = {r["external_artist_id"]: r for r in identity.observed_artist_ids(feed, daily, weekly).collect()}
    assert set(artists) == {"7", "9"}
    assert (artists["7"]["observed_name"], artists["7"]["chart_artist_name"]) == ("Late", "NAME")
    assert (str(artists["7"]["first_seen"]), str(artists["7"]["last_seen"])) == ("2026-08-01", "2026-08-03")
    assert artists["9"]["observed_name"] == "Dated"
    tracks = {r["external_track_id"]: r for r in identity.observed_track_ids(feed, daily, weekly).collect()}
    assert set(tracks) == {"1", "2", "9"}
    assert (tracks["1"]["observed_track_name"], tracks["1"]["external_artist_id"]) == ("Song", "7")
    assert tracks["2"]["external_artist_id"] is None
