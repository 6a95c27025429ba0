"""SparkSession factory with the configuration that the jobs are tuned for."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Static configs that must be set at session startup.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Iterative jobs reuse generated code and its JIT optimizations only while it stays cached.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site of every column expression slows the iterative jobs down.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Applied only if neither the cluster nor the caller has set a value.
DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Spark 4.1 can plan as if a union preserves input partitioning, then execute without it.
    "spark.sql.unionOutputPartitioning": "false",
}


def build_session(
    app_name: str = "graphgauge", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. The master and resources come from ``spark-submit``."""
    conf = {**STARTUP_SETTINGS, **(settings or {})}
    spark = SparkSession.builder.appName(app_name).config(map=conf).getOrCreate()
    for key, value in DEFAULT_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark
