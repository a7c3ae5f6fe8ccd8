"""Keyed upserts into a partitioned Parquet table.

Without a transactional table format, a merge rewrites only the partitions a
batch touches: the batch's rows replace rows with the same key, other rows of
those partitions are kept, and the result overwrites exactly those partitions
(dynamic partition overwrite). The merged rows are checkpointed first so the
write never reads the files it replaces. Merging the same batch twice gives
the same table, so a micro-batch replayed after a failure is harmless, and a
key is never held twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallykit.plans.workspace import ensure_rdd_checkpoint_dir


def read_or_none(spark, path: str, **options: str) -> DataFrame | None:
    """The table at ``path``, or None if nothing has been written there yet."""
    try:
        return spark.read.options(**options).parquet(path)
    except Exception as exc:
        text = str(exc)
        if "PATH_NOT_FOUND" in text or "UNABLE_TO_INFER_SCHEMA" in text or "does not exist" in text:
            return None
        raise


def upsert(batch: DataFrame, target: str, keys: Sequence[str], partition_col: str) -> None:
    """Merge ``batch`` into the table at ``target``; batch rows win on equal keys.

    ``batch`` must carry ``partition_col`` and hold each key at most once.
    Only the partitions present in ``batch`` are read and rewritten.
    """
    spark = batch.sparkSession
    ensure_rdd_checkpoint_dir(spark)
    touched = [r[0] for r in batch.select(partition_col).distinct().collect()]
    if not touched:
        return
    current = read_or_none(spark, target)
    merged = batch
    if current is not None:
        kept = current.where(F.col(partition_col).isin(touched))
        kept = kept.join(batch.select(*keys), list(keys), "left_anti")
        merged = kept.unionByName(batch.select(*current.columns))
    merged = merged.checkpoint(eager=True)
    (merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_col).parquet(target))


def replace_range(batch: DataFrame, target: str, range_col: str, lo, hi, partition_col: str) -> None:
    """Replace every row of ``target`` with ``lo <= range_col < hi`` by ``batch``.

    ``batch`` holds the recomputed rows of that range (with ``partition_col``);
    rows outside the range are kept. Rewritten are the partitions of the batch and those
    that hold old rows of the range. One that would be left without any row keeps the old ones.
    """
    spark = batch.sparkSession
    ensure_rdd_checkpoint_dir(spark)
    current = read_or_none(spark, target)
    merged = batch
    if current is not None:
        inside = F.lit(True)
        if lo is not None:
            inside = inside & (F.col(range_col) >= lo)
        if hi is not None:
            inside = inside & (F.col(range_col) < hi)
        parts = batch.select(partition_col).unionByName(current.where(inside).select(partition_col)).distinct()
        touched = [r[0] for r in parts.collect()]
        kept = current.where(F.col(partition_col).isin(touched) & ~inside)
        merged = kept.unionByName(batch.select(*current.columns))
    merged = merged.checkpoint(eager=True)
    (merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_col).parquet(target))
