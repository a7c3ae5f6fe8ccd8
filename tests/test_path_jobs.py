"""Jobs by path, by sender and over the vocabulary."""

from __future__ import annotations

import pytest

from tallykit.plans import path_jobs, sender_jobs, vocabulary_jobs
from tallykit.plans.workspace import new_scratch
from tests.conftest import assert_same

CASES = [
    (sender_jobs.sender_clock_report, sender_jobs.SENDER_CLOCK_REPORT_SQL),
    (sender_jobs.skew_corrected_word_count, sender_jobs.SKEW_CORRECTED_WORD_COUNT_SQL),
    (vocabulary_jobs.file_keywords, vocabulary_jobs.FILE_KEYWORDS_SQL),
    (vocabulary_jobs.word_collocations, vocabulary_jobs.WORD_COLLOCATIONS_SQL),
    (vocabulary_jobs.word_count_by_file_hour, vocabulary_jobs.WORD_COUNT_BY_FILE_HOUR_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), root, sql)


def test_words_of_one_file_and_of_a_folder(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in/a.txt").write_bytes(b"One two\r\ntwo\rone  \n\n")
    (tmp_path / "in/b.txt").write_bytes("two É".encode())
    count = lambda path, out: {r["word"]: r["count"] for r in path_jobs.word_count_from_files(spark, str(tmp_path / path), str(tmp_path / out)).collect()}
    assert count("in/a.txt", "one") == {"one": 1, "two": 1, "two\rone": 1}
    assert count("in", "all") == {"one": 1, "two": 2, "two\rone": 1, "é": 1}
    with pytest.raises(Exception, match="(?i)exists"):
        count("in", "all")


def test_kmeans_of_the_default_points_and_of_files(spark, tmp_path):
    out = new_scratch(spark, "default-points")
    labelled = path_jobs.kmeans_from_paths(spark, out)
    assert labelled.groupBy("id").count().collect().__len__() == 4 and labelled.count() == 40
    assert spark.read.text(out).count() == 40
    (tmp_path / "p.txt").write_text("0 0\n1 0\n10 0\n10 0\n")
    (tmp_path / "c.txt").write_text("7 0 0\n8 9 0\n")
    found = path_jobs.kmeans_from_paths(spark, out + "2", str(tmp_path / "p.txt"), str(tmp_path / "c.txt"), rounds=2)
    assert sorted(map(tuple, found.collect())) == [(7, 0.0, 0.0), (7, 1.0, 0.0), (8, 10.0, 0.0), (8, 10.0, 0.0)]
