"""Session helpers: the shared work folder, stored intermediates and partition counts."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def work_root(spark: SparkSession) -> str:
    """Shared folder named by ``spark.checkpoint.dir``; outputs and checkpoints go there."""
    # Prefer the configured folder itself: the context's checkpoint folder is a
    # per-application subfolder, and saved models must outlive the application.
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a shared folder")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point the SparkContext at ``spark.checkpoint.dir`` if it has no checkpoint folder."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(work_root(spark))


def work_path(spark: SparkSession, *parts: str) -> str:
    return "/".join([work_root(spark), "farelens", *parts])


def fresh_work_path(spark: SparkSession, name: str) -> str:
    """A new folder under the work root, unique to this run."""
    return work_path(spark, f"{name}-{uuid.uuid4().hex[:12]}")


def path_exists(spark: SparkSession, name: str) -> bool:
    path = spark._jvm.org.apache.hadoop.fs.Path(name)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder; ``target`` must not exist yet."""
    path = spark._jvm.org.apache.hadoop.fs.Path
    if not path(source).getFileSystem(spark._jsc.hadoopConfiguration()).rename(path(source), path(target)):
        raise OSError(f"could not move {source} to {target}")


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def cpu_partitioned(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition on ``keys`` into exactly ``spark.sql.shuffle.partitions`` parts.

    For CPU-heavy stages (parsing, many windows) whose bytes are few: adaptive
    execution sizes partitions by bytes and would merge them into one task, while
    an explicit count is kept. Downstream operators grouped on a superset of
    ``keys`` reuse this partitioning without another exchange.
    """
    return df.repartition(shuffle_partitions(df.sparkSession), *keys)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a new work folder now and continue from the written copy.

    For an intermediate that several branches of a job read: it is computed once, survives
    lost executors, and each branch reads only its own columns.
    """
    path = fresh_work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
