"""Line-oriented text corpora."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

_GLOB = re.compile(r"[*?\[{\\]")


def text_lines(spark: SparkSession, pattern: str) -> DataFrame:
    """One row per line of every file matching ``pattern`` (a path or glob).

    Blank and space-only lines are kept and nothing but the line break is
    removed. Only ``\\n`` ends a line, so a carriage return inside a line stays
    part of it. Large files are split across tasks by the text source.
    """
    reader = spark.read.option("lineSep", "\n")
    folder, _, name = pattern.rpartition("/")
    if folder and _GLOB.search(name) and not _GLOB.search(folder) and _only_files(spark, pattern):
        # one listing of the folder, where the pattern would have every file looked up by itself
        reader, pattern = reader.option("pathGlobFilter", name), folder
    return reader.text(pattern).withColumnRenamed("value", "line")


def _only_files(spark: SparkSession, pattern: str) -> bool:
    """Whether something matches ``pattern``, and no folder that holds anything does."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    files = path(pattern).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(files.globStatus(path(pattern))) and not files.globStatus(path(f"{pattern}/*"))
