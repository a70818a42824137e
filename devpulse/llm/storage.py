"""Intermediate tables in the shared checkpoint folder, so that lost executors never lose finished work."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from devpulse.session import checkpoint_base

_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def new_folder(spark: SparkSession, name: str) -> str:
    """A path for a new table under the folder that ``spark.checkpoint.dir`` names."""
    return f"{checkpoint_base(spark)}/{name}-{uuid.uuid4().hex}"


@contextmanager
def _shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Let Spark drop a finished query's shuffle files at once rather than at some later collection."""
    before = spark.conf.get(_CLEANUP, None)
    spark.conf.set(_CLEANUP, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(_CLEANUP)
        else:
            spark.conf.set(_CLEANUP, before)


class Stored:
    """A DataFrame written as Parquet to the shared folder; ``rows`` reads it back."""

    def __init__(self, frame: DataFrame, name: str, path: str | None = None) -> None:
        spark = frame.sparkSession
        self.path = path or new_folder(spark, name)
        with _shuffles_removed(spark):
            frame.write.option("compression", "zstd").parquet(self.path)
        self.rows = spark.read.schema(frame.schema).parquet(self.path)

    def remove(self) -> None:
        """Delete the files this object wrote; nothing may read ``rows`` any more."""
        sc = self.rows.sparkSession.sparkContext
        folder = sc._jvm.org.apache.hadoop.fs.Path(self.path)
        folder.getFileSystem(sc._jsc.hadoopConfiguration()).delete(folder, True)
