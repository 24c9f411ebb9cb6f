"""Reading the engine's input tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Input tables the engine reads, one Parquet file or folder each.
TABLES = (
    "artist_roster", "agency_logos", "track_master", "feed_chart", "daily_chart", "weekly_chart",
    "artist_snapshots", "video_selections", "share_prices", "landed_responses", "landed_searches",
)


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder``; column pruning and filters reach the scan."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


class Tables:
    """Lazy accessor: ``Tables(spark, folder).feed_chart`` reads on first use."""

    def __init__(self, spark: SparkSession, folder: str, prepared: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.folder = folder
        self._cache: dict[str, DataFrame] = dict(prepared or {})

    def replaced(self, **prepared: DataFrame) -> Tables:
        """The same tables with some of them replaced by what a step produced."""
        return Tables(self.spark, self.folder, {**self._cache, **prepared})

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLES:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = load(self.spark, self.folder, name)
        return self._cache[name]
