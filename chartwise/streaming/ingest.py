"""Incremental ingest: keep a partitioned fact current from newly landed files.

A Structured Streaming file source reads only files it has not seen (its
checkpoint records them), and each micro-batch is upserted into the fact with the
same key and order as the batch load, so the final table does not depend on how
the input was split into batches or on stops and restarts between them.
``trigger(availableNow=True)`` processes everything landed so far and stops.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from chartwise.plans.warehouse import FACTS, FactSpec, upsert_fact


def incremental_upsert(spark: SparkSession, landing: str, schema, spec: FactSpec, target: str,
                       checkpoint: str, files_per_batch: int | None = 1) -> list[dict]:
    """Stream every file newly landed under ``landing`` into the fact at ``target``.

    Returns one report per micro-batch (rows in the fact's touched partitions and
    rejected rows).  The stream stops when no new input is left.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.parquet(landing)
    reports: list[dict] = []

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        report = upsert_fact(spark, batch, spec, target)
        report["batch_id"] = batch_id
        reports.append(report)

    query = (stream.writeStream.foreachBatch(merge_batch)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return reports


def incremental_fact(spark: SparkSession, table: str, landing: str, schema, work_root: str,
                     files_per_batch: int | None = 1) -> tuple[str, list[dict]]:
    """Run the incremental upsert for one of the warehouse facts under ``work_root``
    (the fact and the stream's checkpoint live there) and return the fact's
    path and the batch reports."""
    spec = FACTS[table]
    target = os.path.join(work_root, spec.name)
    reports = incremental_upsert(spark, landing, schema, spec, target, os.path.join(work_root, "checkpoint"), files_per_batch)
    return target, reports
