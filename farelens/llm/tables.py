"""Intermediate tables of one run, written to the shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farelens.session import fresh_work_path

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class RunTables:
    """A new folder for one run. Tables in it survive lost executors and cut lineage.

    ``save`` writes a table and returns it as read back, so Spark knows its true size when
    it chooses a join. The shuffles behind it aren't needed any more and leave the executors'
    disks at once, not when the driver happens to collect garbage. ``drop`` removes tables
    that no later step reads; what the returned result still reads stays in the folder.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.path = fresh_work_path(spark, name)
        self.saved: list[tuple[DataFrame, str]] = []

    def save(self, df: DataFrame) -> DataFrame:
        path = f"{self.path}/{len(self.saved)}"
        before = self.spark.conf.get(SHUFFLE_CLEANUP)
        self.spark.conf.set(SHUFFLE_CLEANUP, "true")
        try:
            df.write.parquet(path)
        finally:
            self.spark.conf.set(SHUFFLE_CLEANUP, before)
        table = self.spark.read.schema(df.schema).parquet(path)
        self.saved.append((table, path))
        return table

    def drop(self, *tables: DataFrame) -> None:
        for table, name in self.saved:
            if any(table is x for x in tables):
                path = self.spark._jvm.org.apache.hadoop.fs.Path(name)
                path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)


def documents(spark: SparkSession, root: str) -> DataFrame:
    """The stored documents under ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/documents.parquet")
