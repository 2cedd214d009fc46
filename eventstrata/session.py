"""SparkSession builder with the settings that the jobs are tuned for.

Every library function uses the caller's session. These settings affect only performance, not
results.
"""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.autoBroadcastJoinThreshold": "15MB",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A single run or micro-batch generates more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # With isolation on, each stream start gets a new class loader and recompiles generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    # Capturing the Python call site costs several JVM calls per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

LOCAL_SETTINGS = {
    "spark.driver.memory": "4g",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
    "spark.ui.showConsoleProgress": "false",
    # Listing a local directory on the driver is faster than scheduling a task to do it.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
    # Task startup is cheap in local mode, so even small writes benefit from using all cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16KB",
    # Without its native library, Hadoop forks a process for every file, checksum file and rename.
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    ),
}


def build_session(
    app_name: str = "eventstrata",
    local_cores: int | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session on the spark-submit master, or locally if `local_cores` is set."""
    builder = SparkSession.builder.appName(app_name).config(map=SETTINGS)
    if local_cores is not None:
        builder = (
            builder.master(f"local[{local_cores}]")
            .config(map=LOCAL_SETTINGS)
            .config("spark.sql.shuffle.partitions", local_cores)
        )
    return builder.config(map=dict(settings or {})).getOrCreate()
