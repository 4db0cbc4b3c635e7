"""Spark session and shared work-folder helpers."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def local_session(
    app_name: str = "loanlens", cores: int = 8, shuffle_partitions: int = 8, checkpoint_dir: str | None = None
) -> SparkSession:
    """A local session configured the way the jobs expect (UTC, AQE on, no UI).

    ``checkpoint_dir`` is the folder that writing jobs use; without it the environment's setting holds.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "16g")
    )
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    return builder.getOrCreate()


class NoWorkFolderError(RuntimeError):
    """The session names no folder that all machines share."""


def work_dir(spark: SparkSession) -> str:
    """The shared folder jobs write bundles, tables and stream checkpoints into: ``spark.checkpoint.dir``."""
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not configured:
        raise NoWorkFolderError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    return configured.rstrip("/")


def new_output_path(spark: SparkSession, name: str) -> str:
    """A path under the work folder that no other run uses."""
    return f"{work_dir(spark)}/loanlens/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """The frame written to the work folder and read back: later steps start from its files, also after lost executors."""
    path = new_output_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a path is a folder, on whatever file system it names."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return files.exists(place) and files.getFileStatus(place).isDirectory()
