"""Loading: upserts are idempotent and order-free, the partitioned warehouse load
reruns to the same fact, and the streaming ingest equals the batch load whatever
the batch boundaries and restarts."""

from __future__ import annotations

import datetime
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from chartwise.operators import upsert
from chartwise.streaming.ingest import incremental_fact
from tests.helpers import rows_of


def test_snapshot_upsert_is_idempotent_and_order_free(spark, odd):
    raw = spark.read.parquet(f"{odd}/artist_snapshots.parquet")
    once = upsert.snapshot_upsert(raw)
    assert rows_of(upsert.snapshot_upsert(raw.unionByName(raw))) == rows_of(once)
    assert rows_of(upsert.snapshot_upsert(raw.orderBy(F.rand(7)).repartition(5))) == rows_of(once)
    again = upsert.merge_upsert(once, upsert.snapshot_typed(raw), upsert.SNAPSHOT_KEYS, upsert.snapshot_order())
    assert rows_of(again.select(*upsert.SNAPSHOT_COLUMNS)) == rows_of(once)


def test_upserts_reject_null_keys(spark):
    # Made-up rows for the test: one with a blank artist name, one repeated exactly.
    schema = ("date date, agency string, sub_agency string, artist_name string, youtube_subscribers bigint, "
              "youtube_total_views bigint, youtube_video_count bigint, youtube_channel_thumbnail string, "
              "wikipedia_pv_ja bigint, wikipedia_pv_en bigint, loaded_at timestamp")
    d, ts = datetime.date(2026, 8, 1), datetime.datetime(2026, 8, 2, 1, 0)
    raw = spark.createDataFrame([(d, "OTHER", None, "  ", 1, 1, 1, None, None, None, ts),
                                 (d, " OTHER", None, "A ", 5, 1, 1, "", None, None, ts),
                                 (d, "OTHER", None, "A", 5, 1, 1, None, None, None, ts)], schema)
    out = upsert.snapshot_upsert(raw).collect()
    assert len(out) == 1 and out[0]["artist_name"] == "A" and out[0]["youtube_channel_thumbnail"] is None


@pytest.mark.parametrize("few", [upsert._FEW_REPEATS, 0])
def test_rows_of_keys_without_repeats_are_not_shuffled(spark, odd, monkeypatch, few):
    monkeypatch.setattr(upsert, "_FEW_REPEATS", few)
    rows, _ = upsert.reject_null_keys(upsert.feed_typed(spark.read.parquet(f"{odd}/feed_chart.parquet")), upsert.FEED_KEYS)
    rule = (upsert.FEED_KEYS, upsert.feed_order(), upsert.FEED_LIST)
    merged = upsert.latest_where_repeated(rows, *rule)
    assert rows_of(merged) == rows_of(upsert.latest_per_key(rows, *rule).select(*rows.columns))
    if few:
        plan = merged._jdf.queryExecution().executedPlan().toString()
        alone = plan.split("LeftAnti")[1].split("BroadcastExchange")[0]
        assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in alone


def test_streaming_ingest_equals_batch_load(spark, small):
    raw = spark.read.parquet(f"{small}/artist_snapshots.parquet")
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing = os.path.join(work, "landing")
    days = [r[0] for r in raw.select(F.to_date("loaded_at")).distinct().orderBy(1).collect()]
    cut = len(days) // 2
    for i, day in enumerate(days[:cut]):
        raw.where(F.to_date("loaded_at") == day).coalesce(1).write.parquet(os.path.join(landing, f"b{i:04d}"))
    target, reports = incremental_fact(spark, "artist_snapshots", landing + "/*", raw.schema, work, 3)
    assert reports
    for i, day in enumerate(days[cut:], start=cut):
        raw.where(F.to_date("loaded_at") == day).coalesce(1).write.parquet(os.path.join(landing, f"b{i:04d}"))
    target, _ = incremental_fact(spark, "artist_snapshots", landing + "/*", raw.schema, work, 2)
    got = rows_of(spark.read.parquet(target).select(*upsert.SNAPSHOT_COLUMNS))
    assert got == rows_of(upsert.snapshot_upsert(raw))
