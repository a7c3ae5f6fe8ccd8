"""A persisted word-count table kept current by merging batches of new files.

Files are grouped into batches by the hour they arrived (from the manifest
``corpus_files``); each batch's word counts are merged into the table: new
words are inserted, known words get their counts added. Adding is not
idempotent, so every merge writes a new snapshot of the table named by the
batch id and only then records the batch in a ledger:

* a batch found in the ledger is skipped, so re-running a batch or the whole
  job changes nothing;
* a run that stopped after writing a snapshot but before the ledger entry
  rewrites that snapshot from the same (immutable) previous one;
* readers take the snapshot of the newest ledgered batch.

Snapshots are kept; pruning old ones is left to the table's owner.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallykit.operators import wordcount as wc
from tallykit.plans.text_jobs import BATCH_WORD_COUNT_SQL
from tallykit.plans.workspace import new_scratch
from tallykit.sources.files import scan_lines
from tallykit.sources.merge import read_or_none
from tallykit.sources.tables import read_table

LEDGER_SCHEMA = "batch_id BIGINT, applied_at TIMESTAMP"


class WordCountTable:
    """Word counts under ``path``: snapshots ``version=<batch>`` plus ``_ledger``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._applied: set[int] | None = None

    def applied(self) -> set[int]:
        """Batch ids in the ledger, read once per object (one writer at a time)."""
        if self._applied is None:
            ledger = read_or_none(self.spark, f"{self.path}/_ledger")
            self._applied = set() if ledger is None else {
                int(r[0]) for r in ledger.select("batch_id").collect()}
        return self._applied

    def latest(self) -> int | None:
        applied = self.applied()
        return max(applied) if applied else None

    def current(self) -> DataFrame | None:
        """The table as of the newest applied batch, or None before the first."""
        last = self.latest()
        return None if last is None else self.spark.read.parquet(f"{self.path}/version={last}")

    def merge(self, batch_id: int, counts: DataFrame) -> bool:
        """Add ``(word, count)`` of one batch; returns False if it was applied already."""
        if batch_id in self.applied():
            return False
        last = self.latest()
        if last is not None and last > batch_id:
            raise ValueError(f"batch {batch_id} is older than the applied batch {last}")
        base = self.current()
        merged = counts.select("word", "count")
        if base is not None:
            merged = base.unionByName(merged).groupBy("word").agg(
                F.sum("count").cast("bigint").alias("count"))
        merged.write.mode("overwrite").parquet(f"{self.path}/version={batch_id}")
        entry = self.spark.createDataFrame([(batch_id,)], "batch_id BIGINT")
        entry.withColumn("applied_at", F.current_timestamp()).coalesce(1).write.mode("append").parquet(
            f"{self.path}/_ledger")
        self.applied().add(batch_id)
        return True


def hourly_batches(corpus_files: DataFrame) -> DataFrame:
    """``(file_name, batch_id)``: the UTC hour a listed file arrived, counted in
    hours since 1970-01-01 00:00 UTC (independent of the session time zone)."""
    hour = F.floor(F.unix_micros(F.col("arrived_ts")) / F.lit(3_600_000_000)).cast("bigint")
    return corpus_files.where(F.col("arrived_ts").isNotNull()).select("file_name", hour.alias("batch_id"))


# Manifest rows (one per file) up to which the manifest is broadcast to the line scan.
MAX_BROADCAST_FILES = 2_000_000


def batch_deltas(lines: DataFrame, batches: DataFrame,
                 max_broadcast_files: int = MAX_BROADCAST_FILES) -> DataFrame:
    """``(batch_id, word, count)`` for all batches in one pass over the lines.

    Lines of files not in the manifest (or without an arrival time) drop out
    in the join. A manifest of at most ``max_broadcast_files`` rows (checked
    with a bounded count) is broadcast, so the lines are never shuffled for
    the join. A larger one is joined after the lines are folded to
    ``(file_name, word, count)``: the join then moves distinct pairs, not
    lines, and a very large file is one row per word instead of a hot key.
    """
    lines = scan_lines(lines)
    n_files = batches.limit(max_broadcast_files + 1).count()
    if n_files <= max_broadcast_files:
        loaded = lines.join(F.broadcast(batches), "file_name", "inner")
        return wc.word_count_by(loaded, ["batch_id"], strip_cr=False)
    per_file = wc.word_count_by(lines, ["file_name"], strip_cr=False)
    joined = per_file.join(batches, "file_name", "inner")
    return joined.groupBy("batch_id", "word").agg(F.sum("count").cast("bigint").alias("count"))


def apply_batches(spark: SparkSession, table: WordCountTable, deltas_path: str,
                  stop_after: int | None = None) -> int:
    """Merge every staged batch not yet applied, oldest first; returns how many ran."""
    deltas = spark.read.parquet(deltas_path)
    ids = sorted(int(r[0]) for r in deltas.select("batch_id").distinct().collect())
    ran = 0
    for b in ids:
        if stop_after is not None and ran >= stop_after:
            break
        if table.merge(b, deltas.where(F.col("batch_id") == b).select("word", "count")):
            ran += 1
    return ran


def word_count_incremental_merge(spark: SparkSession, root: str, table_path: str | None = None,
                                 stop_after: int | None = None) -> DataFrame:
    """Load the corpus hour by hour into a persisted word-count table.

    The run is stopped after ``stop_after`` batches (half of them by default)
    and started again, and the newest batch is then offered once more; the
    ledger makes both harmless. Returns the table after all batches.
    """
    lines = read_table(spark, root, "text_lines")
    batches = hourly_batches(read_table(spark, root, "corpus_files"))
    base = new_scratch(spark, "incremental_word_count")
    deltas_path = f"{base}/deltas"
    batch_deltas(lines, batches).write.partitionBy("batch_id").parquet(deltas_path)
    table = WordCountTable(spark, table_path or f"{base}/table")
    n = spark.read.parquet(deltas_path).select("batch_id").distinct().count()
    apply_batches(spark, table, deltas_path, stop_after=stop_after if stop_after is not None else n // 2)
    apply_batches(spark, table, deltas_path)
    last = table.latest()
    if last is not None:
        deltas = spark.read.parquet(deltas_path)
        table.merge(last, deltas.where(F.col("batch_id") == last).select("word", "count"))
    current = table.current()
    if current is None:
        return spark.createDataFrame([], "word STRING, count BIGINT")
    return current.select("word", "count")


WORD_COUNT_INCREMENTAL_MERGE_SQL = BATCH_WORD_COUNT_SQL.replace(
    "FROM text_lines WHERE line IS NOT NULL",
    "FROM text_lines t JOIN corpus_files c USING (file_name) "
    "WHERE t.line IS NOT NULL AND c.arrived_ts IS NOT NULL")
