"""Text-corpus jobs compared with plain SQL over the same tables."""

from __future__ import annotations

import pytest

from tallykit.plans import text_jobs as tj
from tallykit.sources.tables import from_rows
from tests.conftest import assert_same

CASES = [
    (tj.batch_word_count, tj.BATCH_WORD_COUNT_SQL),
    (tj.batch_word_count_rendered, tj.BATCH_WORD_COUNT_RENDERED_SQL),
    (tj.text_scan, tj.TEXT_SCAN_SQL),
    (tj.tokenize_space, tj.TOKENIZE_SPACE_SQL),
    (tj.word_count_summary, tj.WORD_COUNT_SUMMARY_SQL),
    (tj.word_count_per_file, tj.WORD_COUNT_PER_FILE_SQL),
    (tj.word_file_frequency, tj.WORD_FILE_FREQUENCY_SQL),
    (tj.top_words, tj.TOP_WORDS_SQL),
    (tj.corpus_manifest_check, tj.CORPUS_MANIFEST_CHECK_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), root, sql)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_incremental_merge(spark, request, which):
    from tallykit.plans import incremental
    root = request.getfixturevalue(which)
    assert_same(incremental.word_count_incremental_merge(spark, root), root,
                incremental.WORD_COUNT_INCREMENTAL_MERGE_SQL)


def test_incremental_table_skips_applied_batches(spark):
    import uuid

    from tallykit.plans.incremental import WordCountTable
    path = spark.conf.get("spark.checkpoint.dir") + "/wc-table-" + uuid.uuid4().hex
    table = WordCountTable(spark, path)
    one = spark.createDataFrame([("a", 2), ("b", 1)], "word STRING, count BIGINT")
    two = spark.createDataFrame([("a", 1), ("c", 5)], "word STRING, count BIGINT")
    assert table.merge(1, one)
    assert not table.merge(1, one)
    assert table.merge(2, two)
    assert not table.merge(2, two)
    with pytest.raises(ValueError):
        table.merge(0, one)
    assert sorted(map(tuple, table.current().collect())) == [("a", 3), ("b", 1), ("c", 5)]


def test_batch_deltas_agree_with_and_without_broadcast(spark, sf001):
    from tallykit.plans import incremental
    from tallykit.sources.tables import read_table
    lines = read_table(spark, sf001, "text_lines")
    batches = incremental.hourly_batches(read_table(spark, sf001, "corpus_files"))
    small = sorted(map(tuple, incremental.batch_deltas(lines, batches).collect()))
    large = sorted(map(tuple, incremental.batch_deltas(lines, batches, max_broadcast_files=1).collect()))
    assert small == large and small


def test_only_one_trailing_cr_is_removed(spark, tmp_path):
    rows = [(1, "f", 1, "abc\r\r"), (2, "f", 2, "abc\r"), (3, "f", 3, None)]
    from_rows(spark, "text_lines", rows).write.parquet(str(tmp_path / "text_lines.parquet"))
    counts = {r["word"]: r["count"] for r in tj.batch_word_count(spark, str(tmp_path)).collect()}
    assert counts == {"abc\r": 1, "abc": 1}
    assert {r["word"] for r in tj.top_words(spark, str(tmp_path)).collect()} == set(counts)
