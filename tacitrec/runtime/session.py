"""SparkSession setup for the CLI. Library functions use the session passed by the caller."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Joins on user or item ID rely on adaptive query execution (AQE) to handle skewed keys.
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def start_session(app_name: str) -> SparkSession:
    """Get or create a session; the master and resources come from ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=RECOMMENDED_SETTINGS)
        .getOrCreate()
    )
