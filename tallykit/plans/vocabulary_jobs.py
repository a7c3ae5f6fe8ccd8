"""Jobs that follow the vocabulary of the text corpus: by file and over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallykit.functions.text import token_array
from tallykit.operators import wordcount as wc
from tallykit.plans.incremental import hourly_batches
from tallykit.plans.text_jobs import LOWER_SQL, TOKENIZE_SPACE_SQL
from tallykit.sources.files import scan_lines
from tallykit.sources.tables import read_table

_HOUR = 3_600_000_000


def file_keywords(spark: SparkSession, root: str, top: int = 10) -> DataFrame:
    """The words that tell each text file apart: frequent in it and rare in the others.

    A word scores its count in the file times the logarithm of the number of files over those that hold it.
    Counts are folded per file and word first, so neither a long file nor a common word is more than a row for each pair.
    """
    lines = scan_lines(read_table(spark, root, "text_lines"))
    n_files = lines.agg(F.count_distinct("file_name")).first()[0]
    counts = wc.word_count_by(lines, ["file_name"], strip_cr=False)
    held = counts.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    scored = counts.join(held, "word").withColumn("score", F.col("count") * F.log(F.lit(float(n_files)) / F.col("n")))
    best = Window.partitionBy("file_name").orderBy(F.desc("score"), "word")
    return (scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
            .select("file_name", F.col("rank").cast("int").alias("rank"), "word", "score"))


def word_count_by_file_hour(spark: SparkSession, root: str) -> DataFrame:
    """Words of the files that arrived in each hour, and whether an earlier hour had them.

    Lines are folded to counts per file before they meet the manifest, so a long file costs a row for each of its words.
    """
    counts = wc.word_count_by(scan_lines(read_table(spark, root, "text_lines")), ["file_name"], strip_cr=False)
    hours = hourly_batches(read_table(spark, root, "corpus_files"))
    by_hour = counts.join(hours, "file_name").groupBy("batch_id", "word").agg(F.sum("count").alias("count"))
    first = F.min("batch_id").over(Window.partitionBy("word"))
    return by_hour.select(F.timestamp_micros(F.col("batch_id") * _HOUR).alias("window_start"),
                          F.timestamp_micros((F.col("batch_id") + 1) * _HOUR).alias("window_end"),
                          "word", "count", (F.col("batch_id") == first).alias("is_new"))


def corpus_words(spark: SparkSession, root: str) -> DataFrame:
    """The distinct words of the text corpus."""
    return wc.tokenize(scan_lines(read_table(spark, root, "text_lines")), strip_cr=False).select("word").distinct()


def word_collocations(spark: SparkSession, root: str, least: int = 5, min_score: float = 10.83) -> DataFrame:
    """Neighbouring words of a line that occur together far more often than chance would have it.

    ``score`` is the log-likelihood ratio of the pair; 10.83 leaves a chance of 0.1%. Pairs are counted in
    every task first, and the counts of their words are sums over the counted pairs.
    """
    tokens = scan_lines(read_table(spark, root, "text_lines")).select(token_array("line", strip_cr=False).alias("words"))
    tokens = tokens.where(F.size("words") > 1).withColumn("n", F.size("words") - 1)
    total = float(tokens.agg(F.sum("n")).first()[0] or 0)
    both = F.zip_with(F.slice("words", F.lit(1), F.col("n")), F.slice("words", F.lit(2), F.col("n")),
                      lambda a, b: F.struct(a.alias("word1"), b.alias("word2")))
    counts = tokens.select(F.inline(both)).groupBy("word1", "word2").agg(F.count(F.lit(1)).alias("count"))
    of = lambda word, name: counts.groupBy(word).agg(F.sum("count").cast("double").alias(name))
    pairs = counts.where(F.col("count") >= least).join(of("word1", "a"), "word1").join(of("word2", "b"), "word2")
    a, b, c = F.col("a"), F.col("b"), F.col("count").cast("double")
    cells = [(c, a * b), (a - c, a * (total - b)), (b - c, (total - a) * b), (total - a - b + c, (total - a) * (total - b))]
    terms = [F.when(seen > 0, seen * F.log(seen * total / expected)).otherwise(0.0) for seen, expected in cells]
    scored = pairs.where(c * total > a * b).withColumn("score", 2 * (terms[0] + terms[1] + terms[2] + terms[3]))
    return scored.where(F.col("score") > min_score).select("word1", "word2", "count", "score")


# --- SQL statements of the same results ------------------------------------

_FILE_COUNTS_SQL = f"""
SELECT file_name, word, CAST(count(*) AS BIGINT) AS count
FROM (SELECT file_name, unnest(string_split({LOWER_SQL.format("regexp_replace(line, '\\r$', '')")}, ' ')) AS word
      FROM text_lines WHERE line IS NOT NULL)
WHERE length(word) > 0 GROUP BY ALL
"""

FILE_KEYWORDS_SQL = f"""
WITH counts AS ({_FILE_COUNTS_SQL}),
scored AS (SELECT file_name, word, count * ln((SELECT count(DISTINCT file_name) FROM text_lines) / n) AS score
           FROM counts JOIN (SELECT word, count(*) AS n FROM counts GROUP BY word) USING (word))
SELECT file_name, CAST(rank AS INT) AS rank, word, score
FROM (SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY score DESC, word) AS rank FROM scored) WHERE rank <= 10
"""

WORD_COUNT_BY_FILE_HOUR_SQL = f"""
WITH hours AS (SELECT to_timestamp(epoch_us(arrived_ts) // {_HOUR} * 3600) AS window_start, word, CAST(sum(count) AS BIGINT) AS count
               FROM ({_FILE_COUNTS_SQL}) JOIN corpus_files USING (file_name) WHERE arrived_ts IS NOT NULL GROUP BY ALL)
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, word, count,
       window_start = min(window_start) OVER (PARTITION BY word) AS is_new FROM hours
"""

WORD_COLLOCATIONS_SQL = f"""
WITH pairs AS (SELECT word AS word1, lead(word) OVER (PARTITION BY line_id ORDER BY token_no) AS word2 FROM ({TOKENIZE_SPACE_SQL})),
counted AS (SELECT word1, word2, count(*) AS c FROM pairs WHERE word2 IS NOT NULL GROUP BY ALL),
summed AS (SELECT *, CAST(sum(c) OVER (PARTITION BY word1) AS DOUBLE) AS a, CAST(sum(c) OVER (PARTITION BY word2) AS DOUBLE) AS b,
                  CAST(sum(c) OVER () AS DOUBLE) AS p FROM counted),
cells AS (SELECT *, [c, a - c, b - c, p - a - b + c] AS seen,
                 [a * b / p, a * (p - b) / p, (p - a) * b / p, (p - a) * (p - b) / p] AS expected FROM summed WHERE c >= 5 AND c * p > a * b)
SELECT * FROM (SELECT word1, word2, CAST(c AS BIGINT) AS count,
                      2 * list_sum([CASE WHEN seen[i] > 0 THEN seen[i] * ln(seen[i] / expected[i]) ELSE 0 END FOR i IN [1, 2, 3, 4]]) AS score
               FROM cells) WHERE score > 10.83
"""
