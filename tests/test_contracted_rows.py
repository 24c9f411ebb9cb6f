"""Rules on rows that the tests make up: blank agencies, unranked artwork, whole reads, touched partitions."""

from __future__ import annotations

import datetime

from chartwise.operators import  videos
from chartwise.sources.tables import load

LANDED = ("response_id long, source string, request_key string, fetch_date date, fetched_at timestamp, http_status int, body string")
ROSTER = ("agency string, sub_agency string, artist_name_en string, youtube_channel_id string, wikipedia_title_ja string, "
          "wikipedia_title_en string")


def test_tables_are_read_as_they_are(spark, small):
    plan = load(spark, small, "feed_chart")._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan


def test_videos_are_judged_by_the_title_of_their_details(spark):
    day = datetime.date(2026, 8, 31)
    uploads = spark.createDataFrame([("p", day, 1, "v1", "Live concert"), ("p", day, 2, "v2", "Song MV")], "playlist_id string, date date, position int, video_id string, title string")
    details = spark.createDataFrame([(day, "v1", None, 1000, 200, "10", datetime.date(2026, 8, 28)), (day, "v2", "Concert", 1000, 200, "10", day)],
                                    "date date, video_id string, title string, view_count long, duration_sec int, category_id string, published_date date")
    rows = videos.hot_videos_per_channel(uploads, details).collect()
    assert [(r["video_id"], r["title"], r["age_days"], round(r["velocity"], 9)) for r in rows] == [("v1", None, 3, 115.0)]
