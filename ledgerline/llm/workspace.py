"""Intermediate tables of multi-step jobs, written to the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.session import new_work_path

_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Workspace:
    """A fresh folder for the intermediate tables of one job run.

    Written tables cut the lineage, so a lost executor costs a task and not the
    job. ``drop`` removes a table that this object wrote and no later step reads.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark = spark
        self.root = new_work_path(spark, purpose)
        self._written: set[str] = set()

    def write(self, frame: DataFrame, name: str) -> DataFrame:
        """Write ``frame`` as Parquet and return it read back.

        The shuffle files behind the table are released once it is written.
        """
        if name in self._written:
            raise ValueError(f"{name} was written before")
        path = f"{self.root}/{name}"
        before = self.spark.conf.get(_FREE_SHUFFLES, None)
        self.spark.conf.set(_FREE_SHUFFLES, "true")
        try:
            frame.write.parquet(path)
        finally:
            if before is None:
                self.spark.conf.unset(_FREE_SHUFFLES)
            else:
                self.spark.conf.set(_FREE_SHUFFLES, before)
        self._written.add(name)
        return self.spark.read.schema(frame.schema).parquet(path)

    def drop(self, *names: str) -> None:
        """Remove tables that this run wrote."""
        jvm = self.spark.sparkContext._jvm
        for name in names:
            if name not in self._written:
                raise ValueError(f"{name} was not written here")
            path = jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
            path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
            self._written.discard(name)
