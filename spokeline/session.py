"""Build a Spark session with the recommended settings for these jobs. Any other session also works."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    # Optimize skewed joins even if that adds a shuffle for the next operator.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Iterative jobs create a checkpoint per iteration; let Spark clean up the unreferenced ones.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Jobs repeat the same stages per iteration, batch and system; let them reuse the codegen cache.
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # The JVM does not JIT-compile larger methods, so a very wide stage is faster when it is split.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Recording the Python call site of every Column makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# In local mode, checksum files, parallel partition discovery, coarse input splits and per-session
# class loaders cost more than they save.
LOCAL_SETTINGS = {
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "10000",
    "spark.sql.files.openCostInBytes": "1m",
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the session. Leave ``master`` unset under ``spark-submit``."""
    builder = SparkSession.builder.appName("spokeline").config(map=RECOMMENDED_SETTINGS)
    if master:
        builder = builder.master(master)
        if is_local(master):
            builder = builder.config(map=LOCAL_SETTINGS)
    return builder.config(map=dict(settings or {})).getOrCreate()


def is_local(master: str) -> bool:
    """Return whether ``master`` runs Spark in local mode."""
    return master.partition("[")[0] == "local"
