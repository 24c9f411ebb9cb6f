"""Which days a daily job has to do: those since its last run, and earlier ones that got rows since then."""

from __future__ import annotations

import datetime
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartwise.plans.registry_store import store, stored


@dataclass(frozen=True)
class DueDays:
    """The days to do, in order; ``until`` is the last of them."""
    days: list[datetime.date]
    until: str
    root: str
    name: str
    progress: DataFrame

    def done(self) -> None:
        """Notes that the days are done.  A run that fails before this leaves them due."""
        store(self.progress, self.root, self.name, self.until)


def due_days(sources: list[DataFrame], root: str, name: str, as_of: str) -> DueDays:
    """Days up to ``as_of`` (or the last day done, if that is later) for which ``sources`` have rows that the last run didn't see.

    The rows' ``loaded_at`` tells that; rows without one make their day due every time.  The last day is always due.  Only two
    columns are read, and one value a day comes back.
    """
    spark = sources[0].sparkSession
    rows = reduce(DataFrame.unionByName, (source.select("date", "loaded_at") for source in sources))
    newest = rows.agg(F.unix_micros(F.max("loaded_at"))).first()[0]
    before, last_day = stored(spark, root, name)
    until = max(as_of, last_day or as_of)
    seen_until = before.first()["loaded_until"] if before is not None else None
    if seen_until is not None:
        # Rows of the newest load may have come while the last run was reading.
        rows = rows.where((F.col("date") > F.lit(last_day).cast("date")) | F.col("loaded_at").isNull()
                          | (F.col("loaded_at") >= F.timestamp_micros(F.lit(seen_until))))
    days = {row[0] for row in rows.where(F.col("date") <= F.lit(until).cast("date")).select("date").distinct().collect()}
    progress = spark.range(1).select(F.lit(newest).cast("long").alias("loaded_until"))
    return DueDays(sorted(days | {datetime.date.fromisoformat(until)}), until, root, name, progress)
