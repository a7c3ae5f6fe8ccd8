"""Python hooks for callers' own per-row logic, in the four function shapes
the jobs are made of: a table function (one row to many), a row function, a
row function with a side table, and a pairwise reduce within a group.

The jobs themselves use built-in expressions, which stay in the JVM; these
hooks are the vectorised way in when a caller's logic has no built-in form.
All of them move data as Arrow batches, never one Python call per row, and
the reduce is applied per partition first, so a hot group never lands whole
on one task.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def tokenizer_udtf(delimiter: str = " ", *, strip_cr: bool = True):
    """A Python table function ``tokenize(line) -> (token_no, word)``.

    Same rules as the built-in tokenizer: one trailing CR removed, the whole
    line lower-cased by the Unicode default mapping, split on the literal
    delimiter, empty tokens dropped, positions counted over kept tokens.
    Use it as ``lines.lateralJoin(tokenize(F.col("line").outer()))``.
    """

    @F.udtf(returnType="token_no: int, word: string", useArrow=True)
    class Tokenize:
        def eval(self, line: str | None):
            if line is None:
                return
            if strip_cr and line.endswith("\r"):
                line = line[:-1]
            n = 0
            for part in line.lower().split(delimiter):
                if part:
                    n += 1
                    yield n, part

    return Tokenize


def ratio_udf() -> Callable[[Column, Column], Column]:
    """A vectorised row function ``ratio(total, n) = total / n`` (a centroid mean).

    It works on Arrow arrays directly, which keeps NaN as NaN (a pandas
    round trip would turn it into null).
    """
    @F.arrow_udf(T.DoubleType())
    def ratio(total: pa.Array, n: pa.Array) -> pa.Array:
        return pc.divide(pc.cast(total, pa.float64()), pc.cast(n, pa.float64()))

    return ratio


def _arrow_type(dtype: T.DataType) -> pa.DataType:
    return {T.IntegerType: pa.int32(), T.LongType: pa.int64(), T.DoubleType: pa.float64(),
            T.StringType: pa.string()}[type(dtype)]


def reduce_by_key(df: DataFrame, key: str, values: list[str], *, count_col: str = "n") -> DataFrame:
    """Sum ``values`` and count rows per ``key`` with a pandas reduce per partition.

    Sums follow IEEE addition: a NaN addend makes the sum NaN.

    Each task reduces its own rows to one row per key (the combiner step),
    and Spark's built-in sum merges those partial rows, so the shuffle carries
    at most one row per key per task however skewed the keys are.
    """
    fields = [df.schema[key]] + [T.StructField(v, T.DoubleType()) for v in values] + [
        T.StructField(count_col, T.LongType())]
    schema = T.StructType(fields)

    def ieee_sums(frame: pd.DataFrame, counts: str | None) -> pd.DataFrame:
        # pandas skips NaN in sums; IEEE addition propagates it, so NaN
        # counts are summed alongside and restored afterwards.
        flags = frame[values].isna().astype("int64").add_suffix("__nan")
        g = pd.concat([frame, flags], axis=1).groupby(key, dropna=False, sort=False)
        out = g[values].sum()
        nan_counts = g[list(flags.columns)].sum()
        for v in values:
            out.loc[nan_counts[v + "__nan"].to_numpy() > 0, v] = float("nan")
        out[count_col] = g.size() if counts is None else g[counts].sum()
        return out.reset_index()[[key, *values, count_col]]

    def combine(batches):
        parts = [ieee_sums(b.to_pandas(), None) for b in batches if b.num_rows]
        if parts:
            out = ieee_sums(pd.concat(parts, ignore_index=True), count_col)
            # Built from NumPy arrays so NaN stays a value instead of a null.
            arrays = [pa.array(out[f.name].to_numpy(), type=pa.from_numpy_dtype(out[f.name].dtype))
                      .cast(_arrow_type(f.dataType)) for f in schema.fields]
            yield pa.RecordBatch.from_arrays(arrays, names=[f.name for f in schema.fields])

    partial = df.select(key, *values).mapInArrow(combine, schema)
    return partial.groupBy(key).agg(*[F.sum(v).alias(v) for v in values],
                                     F.sum(count_col).cast("bigint").alias(count_col))
