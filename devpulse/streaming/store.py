"""Keyed Parquet tables maintained by batches, safe to stop and restart at any write.

Every batch writes only its own partition (``_batch``) and never touches rows of earlier ones, so a
stop in the middle loses nothing, and a replayed batch replaces just what it wrote before. Its cost
follows the batch, not the table. Readers choose the best row per key over all batches.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

BATCH = "_batch"


def read_stored(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The stored rows of all batches, with their ``_batch``; no rows before the first write."""
    full = StructType([f for f in schema if f.name != BATCH]).add(BATCH, LongType())
    try:
        return spark.read.schema(full).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], full)


def best_per_key(df: DataFrame, key: str, order: list[str], columns: list[str], pick=F.max) -> DataFrame:
    """One row per key, greatest (or least, with ``pick=F.min``) by ``order`` then the rest."""
    rest = [c for c in columns if c not in order and c != key]
    agg = df.groupBy(key).agg(pick(F.struct(*[F.col(c) for c in order + rest])).alias("_b"))
    return agg.select(key, *[F.col(f"_b.{c}").alias(c) for c in order + rest]).select(*columns)


def write_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Replace only the partitions ``df`` holds rows for."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Store ``df`` as the rows of one batch."""
    write_partitions(df.withColumn(BATCH, F.lit(batch_id).cast("long")), path, [BATCH])


def merge_into(path: str, batch: DataFrame, key: str, order: list[str], columns: list[str], batch_id: int) -> None:
    """Add a batch to a table whose greatest row per key, by ``order``, is the current one."""
    write_batch(best_per_key(batch.where(F.col(key).isNotNull()), key, order, columns), path, batch_id)


def append_new_keys(spark: SparkSession, path: str, batch: DataFrame, key: str, order: list[str],
                    columns: list[str], batch_id: int) -> None:
    """Append rows whose key no earlier batch holds; the least row by ``order`` per key."""
    new = best_per_key(batch.where(F.col(key).isNotNull()), key, order, columns, pick=F.min)
    seen = read_stored(spark, path, new.schema).where(F.col(BATCH) < batch_id).select(key)
    write_batch(new.join(seen, key, "left_anti").select(*columns), path, batch_id)
