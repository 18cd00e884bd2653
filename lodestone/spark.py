"""A SparkSession builder with the settings these jobs are tuned for.

Adaptive execution re-plans joins and shuffle partition counts at run time
and splits skewed join partitions; the web UI is off because batch jobs do
not need it.  On a cluster, pass ``master=None`` and let ``spark-submit``
decide; keep ``spark.checkpoint.dir`` pointed at shared storage.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def build_session(
    master: str | None = "local[*]",
    shuffle_partitions: int = 8,
    app_name: str = "lodestone",
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or get) a session with adaptive execution and skew handling on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark
