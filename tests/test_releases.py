"""Release, discovery and power jobs."""

from __future__ import annotations

import datetime

from chartwise.operators import power_index

POINTS = ("label string, date date, edition_superseded date, artist_name string, track_name string, "
          "external_artist_id string, is_kpop_genre boolean, rank int, points int")
MONDAY = datetime.date(2026, 8, 3)


def days(n: int) -> datetime.timedelta:
    return datetime.timedelta(days=n)


def test_weekly_power_index_ranks_agencies_each_monday(spark):
    # Made-up artists whose only difference is their subscribers, which give half of the power.
    columns = ("date date, agency string, sub_agency string, artist_name string, youtube_subscribers bigint, "
               "youtube_total_views bigint, youtube_video_count bigint, youtube_channel_thumbnail string, "
               "wikipedia_pv_ja bigint, wikipedia_pv_en bigint, loaded_at timestamp")
    rows = [(day, agency, None, artist, subscribers, None, None, None, None, None, datetime.datetime(2026, 8, 20))
            for day, counts in ((MONDAY, (100, 0, 50)), (MONDAY + days(1), (0, 9, 9)), (MONDAY + days(7), (None, 100, 100)))
            for (agency, artist), subscribers in zip((("A", "x"), ("B", "y"), ("B", "z")), counts)]
    found = power_index.weekly_power_index(spark.createDataFrame([], POINTS), spark.createDataFrame(rows, columns),
                                           "2026-08-01", "2026-08-30")
    first, second = MONDAY.isoformat(), (MONDAY + days(7)).isoformat()
    assert [(str(r[0]), *r[1:]) for r in found.orderBy("date", "rank").collect()] == [
        (first, "A", 1, None, 1, 0.5, 0.5), (first, "B", 2, None, 2, 0.25, 0.25),
        (second, "B", 1, 1, 2, 1.0, 1.0), (second, "A", 2, -1, 1, 0.0, 0.0)]
