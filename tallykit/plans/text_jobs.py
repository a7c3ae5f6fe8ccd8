"""Batch jobs over the text corpus (``text_lines`` and ``corpus_files``).

Each public function takes ``(spark, root)``, where ``root`` is the folder that
holds the tables, and returns a DataFrame. The ``*_SQL`` constants state the
same results in plain SQL over tables registered under their own names; the
tests run them in DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallykit.operators import wordcount as wc
from tallykit.plans.workspace import new_scratch
from tallykit.sources import files
from tallykit.sources.tables import read_table

# SQL lower-casing by the Unicode default full mapping: plain lower() plus the
# special cases İ -> i + U+0307, ẞ -> ß and a word-final Σ -> ς (a Σ after a
# letter, not followed by a letter across apostrophes, periods and colons).
LOWER_SQL = (r"lower(regexp_replace(replace(replace({0}, 'İ', 'i' || chr(775)), 'ẞ', 'ß'), "
             r"'(\pL)Σ([\x{{27}}\x{{2019}}.:]*)([^\pL\x{{27}}\x{{2019}}.:]|$)', '\1ς\2\3', 'g'))")


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "text_lines")


def batch_word_count(spark: SparkSession, root: str) -> DataFrame:
    """Count every word of the corpus and persist the ``(word, count)`` table.

    Lines are read with CRLF taken as a line end, lower-cased as a whole and
    split on single spaces; empty tokens are dropped. The result is written
    to a scratch folder and read back, as the job's output table.
    """
    counts = wc.word_count(files.scan_lines(_lines(spark, root)), strip_cr=False)
    out = new_scratch(spark, "batch_word_count")
    counts.write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


BATCH_WORD_COUNT_SQL = f"""
SELECT word, CAST(count(*) AS BIGINT) AS count
FROM (SELECT unnest(string_split({LOWER_SQL.format("regexp_replace(line, '\\r$', '')")}, ' ')) AS word
      FROM text_lines WHERE line IS NOT NULL)
WHERE length(word) > 0
GROUP BY word
"""


def batch_word_count_rendered(spark: SparkSession, root: str) -> DataFrame:
    """Write the word counts as text lines ``(word,count)`` and read them back."""
    counts = wc.word_count(files.scan_lines(_lines(spark, root)), strip_cr=False)
    out = new_scratch(spark, "batch_word_count_text")
    files.write_lines(wc.render_tuple_lines(counts), out)
    return spark.read.option("lineSep", "\n").text(out).withColumnRenamed("value", "line")


BATCH_WORD_COUNT_RENDERED_SQL = f"""
SELECT '(' || word || ',' || CAST(count AS VARCHAR) || ')' AS line
FROM ({BATCH_WORD_COUNT_SQL})
"""


def text_scan(spark: SparkSession, root: str) -> DataFrame:
    """Lines with their file and line number, the CR of a CRLF ending removed."""
    lines = read_table(spark, root, "text_lines")
    return files.scan_lines(lines).select("line_id", "file_name", "line_no", "line")


TEXT_SCAN_SQL = r"""
SELECT line_id, file_name, line_no,
       CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS line
FROM text_lines
"""


def tokenize_space(spark: SparkSession, root: str) -> DataFrame:
    """One row per kept token: ``line_id``, 1-based ``token_no``, ``word``."""
    return wc.tokenize(_lines(spark, root), keep=["line_id"], positions=True)


TOKENIZE_SPACE_SQL = f"""
SELECT line_id, CAST(row_number() OVER (PARTITION BY line_id ORDER BY pos) AS INT) AS token_no, word
FROM (
  SELECT line_id, unnest(parts) AS word, generate_subscripts(parts, 1) AS pos
  FROM (SELECT line_id,
               string_split({LOWER_SQL.format("regexp_replace(line, '\\r$', '')")}, ' ') AS parts
        FROM text_lines WHERE line IS NOT NULL)
)
WHERE length(word) > 0
"""


def word_count_summary(spark: SparkSession, root: str) -> DataFrame:
    """One row: lines, null lines, tokens and distinct words of the corpus."""
    return wc.corpus_summary(_lines(spark, root))


WORD_COUNT_SUMMARY_SQL = f"""
SELECT (SELECT count(*) FROM text_lines)::BIGINT AS n_lines,
       (SELECT count(*) FROM text_lines WHERE line IS NULL)::BIGINT AS n_null_lines,
       (SELECT coalesce(sum(count), 0) FROM ({BATCH_WORD_COUNT_SQL}))::BIGINT AS n_tokens,
       (SELECT count(*) FROM ({BATCH_WORD_COUNT_SQL}))::BIGINT AS n_words
"""


def word_count_per_file(spark: SparkSession, root: str) -> DataFrame:
    """``(file_name, word, count)`` for every word of every file."""
    return wc.word_count_by(_lines(spark, root), ["file_name"])


WORD_COUNT_PER_FILE_SQL = f"""
SELECT file_name, word, CAST(count(*) AS BIGINT) AS count
FROM (SELECT file_name,
             unnest(string_split({LOWER_SQL.format("regexp_replace(line, '\\r$', '')")}, ' ')) AS word
      FROM text_lines WHERE line IS NOT NULL)
WHERE length(word) > 0
GROUP BY file_name, word
"""


def word_file_frequency(spark: SparkSession, root: str) -> DataFrame:
    """``(word, n_files, count)``: how many files hold a word, and how often."""
    return wc.word_file_frequency(_lines(spark, root))


WORD_FILE_FREQUENCY_SQL = f"""
SELECT word, CAST(count(*) AS BIGINT) AS n_files, CAST(sum(count) AS BIGINT) AS count
FROM ({WORD_COUNT_PER_FILE_SQL})
GROUP BY word
"""


def top_words(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """The ``k`` most frequent words with their 1-based rank."""
    return wc.top_words(wc.word_count(_lines(spark, root)), k)


TOP_WORDS_SQL = f"""
SELECT CAST(rank AS INT) AS rank, word, count FROM (
  SELECT row_number() OVER (ORDER BY count DESC, word ASC) AS rank, word, count
  FROM ({BATCH_WORD_COUNT_SQL})
) WHERE rank <= 100
"""


def corpus_manifest_check(spark: SparkSession, root: str) -> DataFrame:
    """Compare the announced files with the lines read (see ``checks.manifest_check``)."""
    from tallykit.operators.checks import manifest_check
    return manifest_check(read_table(spark, root, "corpus_files"), read_table(spark, root, "text_lines"))


CORPUS_MANIFEST_CHECK_SQL = r"""
WITH stats AS (
  SELECT file_name, count(*) AS n_lines,
         count(*) FILTER (WHERE suffix(line, chr(13))) AS n_cr_lines,
         count(line) AS n_non_null
  FROM text_lines GROUP BY file_name
), files AS (
  SELECT file_name, upper(trim(line_ending, ' ')) AS declared FROM corpus_files
)
SELECT coalesce(f.file_name, s.file_name) AS file_name,
       f.declared,
       f.file_name IS NOT NULL AS listed,
       CAST(coalesce(s.n_lines, 0) AS BIGINT) AS n_lines,
       CAST(coalesce(s.n_cr_lines, 0) AS BIGINT) AS n_cr_lines,
       CASE WHEN f.declared = 'CRLF' THEN coalesce(s.n_cr_lines, 0) < coalesce(s.n_non_null, 0)
            WHEN f.declared = 'LF' THEN coalesce(s.n_cr_lines, 0) > 0
            ELSE true END AS mismatch
FROM files f FULL OUTER JOIN stats s ON f.file_name = s.file_name
"""


def approx_distinct_words(spark: SparkSession, root: str, rsd: float = 0.003) -> DataFrame:
    """HyperLogLog++ estimate of the number of distinct words of the corpus."""
    from tallykit.operators.sketches import approx_distinct
    return approx_distinct(wc.tokenize(_lines(spark, root)), rsd=rsd)


def approx_heavy_words(spark: SparkSession, root: str, phi: float = 0.005,
                       eps: float = 0.001) -> DataFrame:
    """Words holding at least ``phi`` of all tokens, with counts at most ``eps*N`` low."""
    from tallykit.operators.sketches import heavy_hitters
    return heavy_hitters(wc.tokenize(_lines(spark, root)), phi=phi, eps=eps)
