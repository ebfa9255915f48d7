"""SparkSession builder with default settings for the library's jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
PARTITIONS_PER_CORE = 4

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Spark ML shuffles and broadcasts JVM objects, including entire word-vector matrices.
    "spark.serializer": "org.apache.spark.serializer.KryoSerializer",
    "spark.kryoserializer.buffer.max": "1g",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for every column expression makes plan building several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "corpusml",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, it is taken from ``spark-submit``.

    Unless set explicitly, the number of shuffle partitions scales with the cluster size. Adaptive
    query execution coalesces the partitions of small shuffles.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()
    if spark.conf.get(SHUFFLE_PARTITIONS, None) is None:
        n_partitions = PARTITIONS_PER_CORE * spark.sparkContext.defaultParallelism
        spark.conf.set(
            SHUFFLE_PARTITIONS,
            max(n_partitions, int(spark.conf.get(SHUFFLE_PARTITIONS))),
        )
    return spark
