"""The stored pool index equals the replay of all days, whatever days the runs cover."""

from __future__ import annotations

from pyspark.sql import functions as F

from chartwise.plans import ranking_jobs
from chartwise.sources.tables import Tables
from tests.helpers import rows_of

FIRST, MISSED_UNTIL, LAST = "2026-08-10", "2026-08-14", "2026-08-15"


def test_stored_index_equals_the_replay(spark, small, odd, tmp_path):
    for name, folder in (("small", small), ("odd", odd)):
        store, t = f"{tmp_path}/{name}", Tables(spark, folder)
        ranking_jobs.other_agency_index(spark, t, FIRST, n=4, keep_rank=6, store=store)
        # The later runs don't see the charts of the first weeks: what they need of them is stored.
        late = t.replaced(feed_chart=t.feed_chart.where("date > '2026-08-04'"), daily_chart=t.daily_chart.where("date > '2026-08-04'"))
        for day in (MISSED_UNTIL, LAST, LAST):
            ranking_jobs.other_agency_index(spark, late, day, n=4, keep_rank=6, store=store)
        whole = ranking_jobs.index_history(spark, t, end=LAST, n=4, keep_rank=6)
        stored = spark.read.parquet(f"{store}/index")
        assert rows_of(stored.select(*whole.columns)) == rows_of(whole)
        assert whole.where(F.col("kept") & (F.col("rank") > 4)).count() or name == "odd"
        log = ranking_jobs.index_change_log(spark, t, end=LAST, n=4, keep_rank=6)
        assert rows_of(spark.read.parquet(f"{store}/change_log").select(*log.columns)) == rows_of(log)
