"""Word counting over text lines.

All operators take a DataFrame with a string ``line`` column (batch or
streaming) and return DataFrames. Counting is a grouped ``count`` that Spark
runs as a two-phase hash aggregate: each task first folds its own tokens, so a
hot word that holds a large share of the corpus costs one row per task in the
shuffle rather than one row per occurrence.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallykit.functions.text import token_array, trim_control


def tokenize(lines: DataFrame, *, line_col: str = "line", delimiter: str = " ",
             strip_cr: bool = True, trim: bool = False, keep: Sequence[str] = (),
             positions: bool = False, word_col: str = "word") -> DataFrame:
    """One row per kept token of every line.

    The whole line is lower-cased, split on the literal ``delimiter`` and
    tokens of length 0 are dropped; with ``trim`` each kept token then loses
    its surrounding U+0000..U+0020 characters (a blank token becomes '').
    ``keep`` names columns carried from the line; ``positions`` adds
    ``token_no``, the 1-based position among the kept tokens.
    """
    tokens = token_array(F.col(line_col), delimiter, strip_cr=strip_cr)
    carried = [F.col(c) for c in keep]
    if positions:
        out = lines.select(*carried, F.posexplode(tokens).alias("token_pos", word_col))
        out = out.select(*keep, (F.col("token_pos") + 1).cast("int").alias("token_no"), word_col)
    else:
        out = lines.select(*carried, F.explode(tokens).alias(word_col))
    if trim:
        out = out.withColumn(word_col, trim_control(F.col(word_col)))
    return out


def word_count(lines: DataFrame, *, line_col: str = "line", delimiter: str = " ",
               strip_cr: bool = True, trim: bool = False) -> DataFrame:
    """``(word, count)`` over all lines, count a BIGINT of at least 1."""
    words = tokenize(lines, line_col=line_col, delimiter=delimiter, strip_cr=strip_cr, trim=trim)
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def word_count_by(lines: DataFrame, keys: Sequence[str], *, line_col: str = "line",
                  delimiter: str = " ", strip_cr: bool = True) -> DataFrame:
    """``(*keys, word, count)``: word counts kept apart per key (file, port, ...)."""
    words = tokenize(lines, line_col=line_col, delimiter=delimiter, strip_cr=strip_cr, keep=keys)
    return words.groupBy(*keys, "word").agg(F.count(F.lit(1)).alias("count"))


def word_file_frequency(lines: DataFrame, *, file_col: str = "file_name") -> DataFrame:
    """``(word, n_files, count)``: files a word occurs in and its total count.

    Counts are first folded per (file, word) and only then per word, so the
    second shuffle carries one row per distinct pair instead of one per token.
    """
    per_file = word_count_by(lines, [file_col])
    return per_file.groupBy("word").agg(
        F.count(F.lit(1)).alias("n_files"), F.sum("count").cast("bigint").alias("count"))


def corpus_summary(lines: DataFrame, *, line_col: str = "line") -> DataFrame:
    """One row: ``n_lines, n_null_lines, n_tokens, n_words`` of the corpus.

    Line-level figures come from a global aggregate over the lines; the word
    figures from ``word_count``, so the text is tokenized once. Both halves are unioned
    and summed, so no join is needed and every step is a partial aggregate.
    """
    line = F.col(line_col)
    per_line = lines.select(
        F.lit(1).cast("bigint").alias("n_lines"),
        F.when(line.isNull(), 1).otherwise(0).cast("bigint").alias("n_null_lines"),
        F.lit(0).cast("bigint").alias("n_tokens"),
        F.lit(0).cast("bigint").alias("n_words"))
    per_word = word_count(lines, line_col=line_col).select(
        F.lit(0).cast("bigint").alias("n_lines"), F.lit(0).cast("bigint").alias("n_null_lines"),
        F.col("count").alias("n_tokens"), F.lit(1).cast("bigint").alias("n_words"))
    both = per_line.unionByName(per_word)
    return both.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c)
                      for c in ("n_lines", "n_null_lines", "n_tokens", "n_words")])


def top_words(counts: DataFrame, k: int = 100) -> DataFrame:
    """``(rank, word, count)`` for the ``k`` most frequent words.

    Order is count descending, then word ascending in code-point order (Spark
    compares strings by their UTF-8 bytes, which is code-point order). The
    limit runs as a per-partition top-k followed by a merge of at most
    ``k`` rows per partition; ranks are numbered on those ``k`` rows only.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    order = [F.col("count").desc(), F.col("word").asc()]
    top = counts.orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "word", "count")


def render_tuple_lines(counts: DataFrame, *, keep: Sequence[str] = ()) -> DataFrame:
    """``line = (word,count)``, the form tuple records print in; nothing escaped."""
    line = F.concat(F.lit("("), F.col("word"), F.lit(","), F.col("count").cast("string"), F.lit(")"))
    return counts.select(*keep, line.alias("line"))


def render_record_lines(counts: DataFrame, *, keep: Sequence[str] = ()) -> DataFrame:
    """``line = WC{word='w', count=n}``, the named-record form; nothing escaped."""
    line = F.concat(F.lit("WC{word='"), F.col("word"), F.lit("', count="),
                    F.col("count").cast("string"), F.lit("}"))
    return counts.select(*keep, line.alias("line"))
