"""Text files in and out.

Readers return one row per line; writers take DataFrames of already rendered
lines or of delimited columns. Writers fail when the target exists unless the
caller asks for another mode, so a finished result is never overwritten by
accident.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallykit.functions.text import strip_trailing_cr


def scan_lines(lines: DataFrame, *, line_col: str = "line") -> DataFrame:
    """Normalise line-reader output: remove one trailing CR, keep everything else.

    Taking CRLF as a line end means the CR before the newline is not content.
    Inner CRs, tabs and blanks stay; an empty line stays empty; a null line
    stays null; no row is added or dropped.
    """
    return lines.withColumn(line_col, strip_trailing_cr(F.col(line_col)))


def read_text_files(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """Read text files as ``(file_name, line)`` rows, one per line.

    Lines end at LF only (a lone CR is kept inside the line) and the CR of a
    CRLF ending is removed, so LF and CRLF files give the same lines.
    """
    raw = spark.read.option("lineSep", "\n").text(path)
    return scan_lines(raw.select(F.col("_metadata.file_path").alias("file_name"),
                                 F.col("value").alias("line")))


def write_lines(df: DataFrame, path: str, *, line_col: str = "line", mode: str = "errorifexists") -> None:
    """Write one text line per row to the folder ``path``."""
    df.select(F.col(line_col).alias("value")).write.mode(mode).text(path)


def write_delimited(df: DataFrame, path: str, columns: Sequence[str], *, sep: str = " ",
                    mode: str = "errorifexists") -> None:
    """Write headerless, unquoted delimited rows (``id x y`` lines) to ``path``.

    Doubles are printed in the JVM's shortest round-trip form, so reading a
    line back gives the same value; NaN and the infinities print as
    ``NaN``, ``Infinity`` and ``-Infinity``.
    """
    line = F.concat_ws(sep, *[F.col(c).cast("string") for c in columns])
    write_lines(df.select(line.alias("line")), path, mode=mode)


def render_delimited(df: DataFrame, columns: Sequence[str], *, sep: str = " ") -> DataFrame:
    """The ``line`` column ``write_delimited`` would write, as a DataFrame."""
    return df.select(F.concat_ws(sep, *[F.col(c).cast("string") for c in columns]).alias("line"))


def render_labelled_tuples(df: DataFrame, *, id_col: str = "id", x_col: str = "x",
                           y_col: str = "y") -> DataFrame:
    """``line = (id,x y)``, the printed form of a labelled point as an (id, point) pair."""
    line = F.concat(F.lit("("), F.col(id_col).cast("string"), F.lit(","),
                    F.col(x_col).cast("string"), F.lit(" "), F.col(y_col).cast("string"), F.lit(")"))
    return df.select(line.alias("line"))
