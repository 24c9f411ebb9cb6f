"""The daily run on landed responses doubles nothing when it runs again."""

from __future__ import annotations

import tempfile

from chartwise.plans import daily_run
from tests.helpers import rows_of


def test_landed_day_reruns_to_the_same_rows(spark, small):
    root = tempfile.mkdtemp(prefix="run-")
    first = rows_of(daily_run.landed_day_rankings(spark, small, root))
    landed = {name: spark.read.parquet(f"{root}/landed/{name}").count() for name in daily_run.RANKED}
    assert rows_of(daily_run.landed_day_rankings(spark, small, root)) == first
    assert {name: spark.read.parquet(f"{root}/landed/{name}").count() for name in daily_run.RANKED} == landed
    assert {r[1] for r in first} == {"top", "hot"}
