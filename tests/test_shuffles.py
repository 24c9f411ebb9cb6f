"""How often chart rows are shuffled: the jobs on all chart history are bound by it."""

from __future__ import annotations

import re

from chartwise.plans import identity_jobs, snapshot_jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_artwork_reduces_only_the_newest_day(spark, small):
    plan = _plan(snapshot_jobs.track_artwork_choice(spark, small))
    whole_rows = [columns for columns in re.findall(r"FileScan parquet \[([^\]]*)\]", plan) if "feed_updated" in columns or "apple_track_id" in columns]
    assert len(whole_rows) == 1
    assert re.search(r"LeftSemi", plan)


def test_charted_ids_are_reduced_by_hashing(spark, small):
    for job in (identity_jobs.observed_artist_ids, identity_jobs.observed_track_ids):
        charts = _plan(job(spark, small)).split("Exchange hashpartitioning(platform")[-1]
        assert "HashAggregate" in charts and "SortAggregate" not in charts, job.__name__
