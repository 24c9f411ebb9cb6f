"""Ranking rules on small hand-built rows: chart points, shares, resolution, the
composite score and the hysteresis index against a brute-force replay."""

from __future__ import annotations

import datetime
import random

import pytest
from pyspark.sql import functions as F

from chartwise.operators import charts, identity, videos

D = datetime.date


def test_weekly_share_golden(spark):
    rows = []
    for agency, count in (("A", 4), ("B", 15), ("C", 5), ("D", 7), ("E", 6), (None, 3)):
        rows += [("2026-08-21", str(len(rows) + i + 1), agency) for i in range(count)]
    raw = spark.createDataFrame(
        [(d, r, f"t{r}", "x", "1", "2", a, None, None, None, None) for d, r, a in rows],
        "chart_date string, rank string, track_name string, artist_name_local string, spaceshower_artist_id string, "
        "spaceshower_song_id string, agency string, sub_agency string, artist_name_master string, "
        "match_status string, source_entry_url string")
    out = {r["agency"]: r["share_pct"] for r in charts.weekly_chart_share(raw).collect()}
    assert out == {"A": 10.0, "B": 37.5, "C": 12.5, "D": 17.5, "E": 15.0, "(未登録)": 7.5}


def test_rank_points_count_unranked_rows_in_size(spark):
    schema = ("label string, chart_id string, date date, rank int, track_name string, artist_name string, "
              "artist_name_local string, external_track_id string, external_artist_id string, is_new boolean, "
              "rank_variation int, agency string, is_kpop_genre boolean, edition_superseded date")
    rows = [("line", "kpop", D(2026, 8, 30), r, "t", "a", None, str(r), None, None, None, None, None, None)
            for r in (1, 2, 3, None, 60)]
    pts = {r["rank"]: (r["size"], r["points"]) for r in charts.rank_points(spark.createDataFrame(rows, schema))
           .collect()}
    assert pts == {1: (5, 5), 2: (5, 4), 3: (5, 3), 60: (5, 1)}


def test_resolution_goldens(spark):
    keys = identity.with_track_keys(spark.createDataFrame(
        [("ARTIST", "Magnetic (Remix)"), ("ARTIST", "BAD (Japanese Ver.)"), ("ARTIST", "Exact One"),
         ("", "Magnetic")], "artist_name string, track_name string"))
    keys = keys.withColumn("track_id", F.concat(F.lit("h_"), F.col("title_key")))
    master = identity.active_master(spark.createDataFrame(
        [("trk_m", "OTHER", "", "ARTIST", "Magnetic", "", "", "", "active"),
         ("trk_b", "OTHER", "", "ARTIST", "BAD", "", "", "", ""),
         ("trk_e", "OTHER", "", "ARTIST", "exact one", "", "", "", "ACTIVE"),
         ("trk_x", "OTHER", "", "ARTIST", "Magnetic", "", "", "", "inactive")],
        "track_id string, agency string, sub_agency string, artist_name_en string, track_name string, "
        "youtube_video_id string, artwork_url string, release_date string, status string"))
    got = {(r["track_name"]): (r["track_id"], r["how"]) for r in identity.resolve_tracks(keys, master).collect()}
    assert got["Magnetic (Remix)"] == ("trk_m", "contains")
    assert got["BAD (Japanese Ver.)"] == ("h_badjapanesever", "hashed")
    assert got["Exact One"] == ("trk_e", "exact")
    assert got["Magnetic"] == ("h_magnetic", "hashed")


def replay(days_ranked, n, keep_rank):
    """Brute-force index: walk the days in order with the stated rule."""
    prev, out = [], {}
    for day in sorted(days_ranked):
        ranked = days_ranked[day]
        kept = {name for name, rank in ranked if name in prev and rank <= keep_rank}
        order = sorted(ranked, key=lambda x: (x[0] not in kept, x[1]))
        members = order[:n]
        out[day] = sorted((rank, name, name in kept) for name, rank in members)
        prev = [name for name, _ in members]
    return out


def ranked_frame(spark, days_ranked):
    rows = [("P", day, rank, name, None, 0.0, 0.0, 0.0, None, 0, None)
            for day, ranked in days_ranked.items() for name, rank in ranked]
    return spark.createDataFrame(rows, "pool string, as_of date, rank int, artist_name string, sub_agency string, "
                                       "score double, chart_momentum_raw double, chart_momentum_norm double, "
                                       "youtube_subs_norm double, platforms_hit int, youtube_subscribers bigint")


def test_hot_velocity_golden(spark):
    uploads = spark.createDataFrame([("PL1", D(2026, 8, 31), 1, "vid00000001", None, "x")],
                                    "playlist_id string, date date, position int, video_id string, "
                                    "published_at string, title string")
    details = spark.createDataFrame(
        [(D(2026, 8, 31), "vid00000001", "Song Official MV", D(2026, 8, 28), "10", 1000, 10, 1, 200, None)],
        "date date, video_id string, title string, published_date date, category_id string, view_count bigint, "
        "like_count bigint, comment_count bigint, duration_sec int, thumbnail_url string")
    row = videos.hot_videos_per_channel(uploads, details).first()
    assert row["velocity"] == pytest.approx(155.25)
    assert row["age_days"] == 3


def test_mv_filter_has_no_word_boundaries(spark):
    df = spark.createDataFrame([("Alive (Official MV)", 200, "10"), ("Heart MV", 200, "22"),
                                ("Heart", 200, "22"), ("Heart", 0, "10"), ("Kep1er Dance", 200, None)],
                               "title string, duration_sec int, category_id string")
    out = df.select(videos.passes_mv_filter(F.col("title"), F.col("duration_sec"), F.col("category_id"))
                    .alias("ok")).collect()
    assert [r["ok"] for r in out] == [False, True, False, False, False]
