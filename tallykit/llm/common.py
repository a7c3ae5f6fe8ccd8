"""Helpers shared by the corpus operators."""

from __future__ import annotations

import json
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallykit.plans.workspace import WorkspaceError, checkpoint_root, new_scratch

#: A word is a run of characters other than space and U+0009..U+000D.
WORD = r"[^\x20\x09-\x0D]+"


def scratch(spark: SparkSession, name: str) -> str:
    """A fresh folder path under the shared checkpoint folder.

    A local session without ``spark.checkpoint.dir`` gets one of its own; on a
    cluster the missing setting is an error.
    """
    try:
        checkpoint_root(spark)
    except WorkspaceError:
        if not spark.sparkContext.master.startswith("local"):
            raise
        spark.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="tallykit-"))
    return new_scratch(spark, name)


#: Lists that are told of every table ``written`` makes.
_WATCHERS: list[list[str]] = []


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a table in the shared folder: computed once, safe from lost executors."""
    path = scratch(df.sparkSession, name)
    for watcher in _WATCHERS:
        watcher.append(path)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def written_tables() -> Iterator[list[str]]:
    """The folders of all tables that are written inside the ``with`` block."""
    made: list[str] = []
    _WATCHERS.append(made)
    try:
        yield made
    finally:
        _WATCHERS.remove(made)


def remove_tables(spark: SparkSession, made: list[str]) -> None:
    """Remove tables that this process wrote and nobody reads any more."""
    for path in made:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The document table of a folder."""
    return spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")


def constant(value, ddl: str) -> Column:
    """A Python value (lists, dicts, numbers) as a constant column of type ``ddl``."""
    return F.from_json(F.lit(json.dumps(value)), ddl)


def small_table(spark: SparkSession, rows: list[dict], ddl: str) -> DataFrame:
    """A few driver-side rows as a DataFrame; ``ddl`` lists the fields."""
    return spark.range(1).select(F.inline(constant(rows, f"array<struct<{ddl}>>")))


def without(df: DataFrame, *names: str) -> list[str]:
    """Columns of ``df`` but those that an operator is about to write."""
    taken = {n.lower() for n in names}
    return [c for c in df.columns if c.lower() not in taken]
