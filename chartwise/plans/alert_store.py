"""Alerts as a daily job: each run starts from where every artist stood after an earlier one.

The store's folder holds the dated ``alerts`` and, for the last day of each run, one row of state for each artist.  A run reads the
newest state before the first day that is new or got late rows, and the snapshots since.  It also renews the later
states, so that every stored state agrees with all rows seen so far.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartwise.operators import metrics
from chartwise.plans.due_days import due_days
from chartwise.plans.warehouse import _exists, days_replaced
from chartwise.session import saved_once


def update_alerts(t, root: str, as_of: str, step: int = 1_000_000) -> DataFrame:
    """Brings the stored alerts up to ``as_of`` and returns all of them; they equal those of a run over all snapshots."""
    due = due_days([t.artist_snapshots], root, "alerts_done", as_of)
    first, last, path = due.days[0], due.days[-1], f"{root}/alert_states"
    states = t.spark.read.parquet(path).where(F.col("agency").isNotNull()) if _exists(t.spark, path) else None
    kept = [row[0] for row in t.spark.read.parquet(path).select("date").distinct().collect()] if states else []
    start = max((day for day in kept if day < first), default=None)
    rows = t.artist_snapshots.where(F.col("date") <= F.lit(last))
    if start:
        rows = rows.where(F.col("date") > F.lit(start))
    running = saved_once(metrics.running_growth(rows, states.where(F.col("date") == F.lit(start)) if start else None), "artist-growth")
    to_renew = sorted({day for day in kept if day >= first} | {last})
    days_replaced(metrics.growth_state(running, to_renew), to_renew, path, "agency")
    redone = [first + datetime.timedelta(days=i) for i in range((last - first).days + 1)]
    alerts = days_replaced(metrics.growth_alerts(running, step).where(F.col("date") >= F.lit(first)), redone, f"{root}/alerts", "alert")
    due.done()
    return alerts
