"""Published rankings against the daily job run on what was loaded by then."""

from __future__ import annotations

import datetime

import pytest
from chartwise.plans import ranking_jobs
from chartwise.sources.tables import Tables
from tests.helpers import rows_of


@pytest.mark.parametrize("which", ["small", "odd"])
def test_corrections_equal_a_run_on_the_rows_of_the_time(spark, request, which):
    t, start, end = Tables(spark, request.getfixturevalue(which)), "2026-08-12", "2026-08-14"
    found = ranking_jobs.ranking_corrections(spark, t, start, end)
    expected = set()
    for k in range(3):
        day = datetime.date.fromisoformat(start) + datetime.timedelta(days=k)
        by_then = f"loaded_at < timestamp'{day + datetime.timedelta(days=2)} 00:00:00'"
        then = t.replaced(**{name: getattr(t, name).where(by_then) for name in ("feed_chart", "daily_chart", "video_selections")})
        lists = [{(r["rank_type"], r["track_id"]): r["rank"] for r in ranking_jobs.song_rankings_daily(spark, tables, str(day)).collect()} for tables in (then, t)]
        expected |= {(day, *key, lists[0].get(key), lists[1].get(key)) for key in lists[0].keys() | lists[1].keys() if lists[0].get(key) != lists[1].get(key)}
    rows = found.collect()
    assert {(r["date"], r["rank_type"], r["track_id"], r["published_rank"], r["current_rank"]) for r in rows} == expected and len(rows) == len(expected)
    assert all((r["change"] == "entered", r["change"] == "left") == (r["published_rank"] is None, r["current_rank"] is None) for r in rows)


def test_nothing_changes_without_late_rows(spark, small):
    t = Tables(spark, small)
    on_time = t.replaced(**{name: getattr(t, name).where("to_date(loaded_at) <= date_add(date, 1)") for name in ("feed_chart", "daily_chart", "video_selections")})
    assert rows_of(ranking_jobs.ranking_corrections(spark, on_time, "2026-08-12", "2026-08-14")) == []
