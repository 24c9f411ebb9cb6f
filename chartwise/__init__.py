"""chartwise: a Spark-native daily music-popularity engine.

It turns chart positions, artist counters, video selections, share prices and raw
API responses into typed facts, reconciled identities, rankings, a hysteresis index,
growth metrics, data-quality checks and a nested daily report.  Every operator is a
function from DataFrames to a DataFrame; nothing is collected to the driver.
"""

__all__ = ["session", "functions", "sources", "operators", "plans", "streaming"]
