"""Keep a stored table of yearly totals up to date as report batches arrive.

Each arriving batch is summed per year and merged into the stored table:
new years are inserted, known years updated. The table is versioned by the
micro-batch id (``version=<id>``); batch b reads the newest version below b
and writes version b. A batch replayed after a crash rewrites the same
version from the same base, so no batch is ever counted twice, and the
stream's checkpoint makes a restarted job skip batches already merged.
The stored table has one row per year, so each merge is a small join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.operators.sales import yearly_totals
from ledgerline.sources.schemas import REPORT_SCHEMA
from ledgerline.streaming.feed import wait_until_done

VERSION = "version"
TOTALS_SCHEMA = T.StructType([
    T.StructField("year", T.IntegerType(), True),
    T.StructField("total", T.LongType(), True),
    T.StructField("n_records", T.LongType(), True),
])


def _versions(spark: SparkSession, table: str) -> list[int]:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(table)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    out = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if name.startswith(f"{VERSION}=") and fs.exists(
                jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            out.append(int(name.split("=", 1)[1]))
    return sorted(out)


def _version_path(table: str, version: int) -> str:
    return f"{table}/{VERSION}={version:010d}"


def stored_totals(spark: SparkSession, table: str, before: int | None = None) -> DataFrame:
    """The newest committed version of the table (below ``before`` if given)."""
    versions = [v for v in _versions(spark, table) if before is None or v < before]
    if not versions:
        return spark.createDataFrame([], TOTALS_SCHEMA)
    return spark.read.schema(TOTALS_SCHEMA).parquet(_version_path(table, versions[-1]))


def merge_batch(spark: SparkSession, batch: DataFrame, batch_id: int, table: str) -> None:
    """Merge one batch of reports into the stored yearly totals as version ``batch_id``."""
    delta = yearly_totals(batch, "year", "euros").withColumnsRenamed(
        {"total": "d_total", "n_records": "d_n"})
    base = stored_totals(spark, table, before=batch_id)
    merged = (base.join(delta, "year", "full_outer")
              .select("year",
                      (F.coalesce("total", F.lit(0)) + F.coalesce("d_total", F.lit(0))).cast("bigint").alias("total"),
                      (F.coalesce("n_records", F.lit(0)) + F.coalesce("d_n", F.lit(0))).cast("bigint").alias("n_records")))
    merged.coalesce(1).write.mode("overwrite").parquet(_version_path(table, batch_id))


def merger(spark: SparkSession, table: str, keep: int | None = None):
    """foreachBatch function merging each batch into ``table``.

    With ``keep`` only the newest ``keep`` versions written by this merger
    survive (at least two, because a replayed batch re-reads the version
    before it); versions from earlier runs are never touched.
    """
    written: list[int] = []

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_batch(spark, batch, batch_id, table)
        if batch_id not in written:
            written.append(batch_id)
        while keep is not None and len(written) > max(keep, 2):
            old = written.pop(0)
            jvm = spark.sparkContext._jvm
            path = jvm.org.apache.hadoop.fs.Path(_version_path(table, old))
            path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)

    return merge


def upsert_until_done(spark: SparkSession, source: str, checkpoint: str, table: str,
                      max_files_per_trigger: int = 1, timeout_s: float | None = None,
                      keep: int | None = None) -> DataFrame:
    """Merge every report file now in ``source`` (Parquet) into ``table``; return its newest version."""
    stream = (spark.readStream.schema(REPORT_SCHEMA)
              .option("maxFilesPerTrigger", str(max_files_per_trigger))
              .parquet(source))
    query = (stream.writeStream
             .option("checkpointLocation", checkpoint)
             .foreachBatch(merger(spark, table, keep))
             .trigger(availableNow=True)
             .start())
    wait_until_done(query, timeout_s)
    return stored_totals(spark, table)
