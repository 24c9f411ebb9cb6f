"""Daily jobs that start from stored state give what a run over all rows gives, also after late rows and missed days."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from chartwise.operators import metrics
from chartwise.operators.upsert import SNAPSHOT_COLUMNS
from chartwise.plans import ranking_jobs
from chartwise.plans.alert_store import update_alerts
from chartwise.plans.due_days import due_days
from chartwise.plans.points_store import rankings_from_sums, update_day_sums
from chartwise.sources.tables import Tables
from tests.helpers import rows_of

RUNS = ("2026-08-10", "2026-08-14", "2026-08-15")


def loaded_by(t: Tables, day: str) -> Tables:
    """The tables as they were at the end of ``day``."""
    known = F.col("loaded_at").isNull() | (F.to_date("loaded_at") <= F.lit(day).cast("date"))
    return t.replaced(**{name: getattr(t, name).where(known) for name in ("feed_chart", "daily_chart", "artist_snapshots")})


def test_due_days(spark, tmp_path):
    def rows(*loads: tuple[str, str | None]):
        return spark.createDataFrame(loads, "date string, loaded_at string").select(
            F.col("date").cast("date"), F.col("loaded_at").cast("timestamp"))

    first = rows(("2026-08-01", "2026-08-01 09:00"), ("2026-08-02", "2026-08-02 09:00"), ("2026-08-04", "2026-08-02 09:00"))
    due = due_days([first], str(tmp_path), "done", "2026-08-03")
    assert [str(day) for day in due.days] == ["2026-08-01", "2026-08-02", "2026-08-03"]
    assert due_days([first], str(tmp_path), "done", "2026-08-03").days == due.days  # not done yet
    due.done()
    # The newest load is looked at again; day 1 has a late row, day 4 is new.
    due = due_days([first, rows(("2026-08-01", "2026-08-04 09:00"))], str(tmp_path), "done", "2026-08-04")
    assert [str(day) for day in due.days] == ["2026-08-01", "2026-08-02", "2026-08-04"]
    due.done()
    # A rerun of an earlier day still does what came late for the days after it.
    late = due_days([first, rows(("2026-08-04", "2026-08-05 09:00"), ("2026-08-02", None))], str(tmp_path), "done", "2026-08-02")
    assert [str(day) for day in late.days] == ["2026-08-02", "2026-08-04"]


def test_alerts_from_state_equal_the_whole_run(spark, small, odd, tmp_path):
    for name, folder in (("small", small), ("odd", odd)):
        t = Tables(spark, folder)
        for day in RUNS:
            alerts = update_alerts(loaded_by(t, day), f"{tmp_path}/{name}", day)
        known = loaded_by(t, RUNS[-1]).artist_snapshots.where(F.col("date") <= RUNS[-1])
        assert rows_of(alerts) == rows_of(metrics.threshold_alerts(known))
        assert alerts.where("alert = 'growth_spike'").count() or name == "odd"


def test_a_late_row_takes_back_alerts(spark, tmp_path):
    columns = "date date, agency string, artist_name string, youtube_subscribers long, wikipedia_pv_ja long, wikipedia_pv_en long, loaded_at timestamp"

    def snapshots(*rows):
        made = [(datetime.date(2026, 8, day), "A", "Act", subs, None, None, datetime.datetime(2026, 8, loaded, 9)) for day, subs, loaded in rows]
        df = spark.createDataFrame(made, columns)
        missing = [c for c in SNAPSHOT_COLUMNS if c not in df.columns]
        return Tables(spark, "").replaced(artist_snapshots=df.withColumns({c: F.lit(None).cast("string") for c in missing}))

    rows = [(1, 900_000, 1), (2, 1_100_000, 2), (3, 1_200_000, 3)]
    for n in (1, 2, 3):
        alerts = update_alerts(snapshots(*rows[:n]), str(tmp_path), f"2026-08-0{n}")
    assert [(str(r["date"]), r["alert"], r["value"]) for r in alerts.collect()] == [("2026-08-02", "milestone", 1_000_000)]
    # Day 2 is corrected on day 4: the milestone moves to day 3, whose growth is now far above the mean.
    alerts = update_alerts(snapshots(*rows, (2, 910_000, 4), (4, 1_210_000, 4)), str(tmp_path), "2026-08-04")
    assert sorted((str(r["date"]), r["alert"], r["value"]) for r in alerts.collect()) == [
        ("2026-08-03", "growth_spike", 290_000), ("2026-08-03", "milestone", 1_000_000)]


def test_rankings_from_day_sums_equal_those_from_charts(spark, small, odd, tmp_path):
    for name, folder in (("small", small), ("odd", odd)):
        t = Tables(spark, folder)
        for day in RUNS:
            sums = update_day_sums(loaded_by(t, day), f"{tmp_path}/{name}", day)
        known = loaded_by(t, RUNS[-1])
        whole = ranking_jobs.song_rankings_daily(spark, known, RUNS[-1])
        # The ranking itself doesn't see the daily charts any more.
        unread = known.replaced(**{c: getattr(known, c).where(F.lit(False)) for c in ("feed_chart", "daily_chart")})
        assert rows_of(rankings_from_sums(unread, sums, RUNS[-1], RUNS[-1]).select(*whole.columns)) == rows_of(whole)
        assert whole.count() or name == "odd"
