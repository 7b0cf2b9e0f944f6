"""Small helpers for frames whose columns and lineage an operator does not control."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from eventide.session import job_folder


def fresh(frame: DataFrame, stem: str) -> str:
    """A column name that the frame does not have yet."""
    taken = {name.lower() for name in frame.columns}
    while stem.lower() in taken:
        stem += "_"
    return stem


def _reread(frame: DataFrame, path: str) -> DataFrame:
    # Spark removes the shuffle files of finished steps once the driver's collector finds that no plan needs them.
    collect = frame.sparkSession._jvm.System.gc
    collect()
    frame.write.parquet(path)
    collect()
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def cut_lineage(frame: DataFrame) -> DataFrame:
    """The frame's rows, written as a table below the shared checkpoint folder and read from there."""
    return _reread(frame, job_folder(frame.sparkSession, "tables"))


@contextmanager
def brief_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """``cut_lineage`` for large tables that only the steps of one block read: its end removes them."""
    folder, count = job_folder(spark, "tables"), itertools.count()
    yield lambda frame: _reread(frame, f"{folder}/{next(count)}")
    made = spark._jvm.org.apache.hadoop.fs.Path(folder)
    made.getFileSystem(spark._jsc.hadoopConfiguration()).delete(made, True)
