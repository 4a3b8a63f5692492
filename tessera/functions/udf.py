"""User functions: register a caller's function for SQL and the DataFrame API, run a caller's tokenizer.

Built-in expressions stay in generated JVM code; a Python function is the slow
path, so these helpers use Arrow-batched pandas functions.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def register_pandas_function(spark: SparkSession, name: str, fn: Callable[..., pd.Series], return_type: str):
    """Register ``fn`` (Series in, Series out) as a vectorised function callable from SQL by ``name``."""
    udf = F.pandas_udf(fn, return_type)
    spark.udf.register(name, udf)
    return udf


def apply_function(df: DataFrame, name: str, cols: list[str], out: str) -> DataFrame:
    """Call a registered function by name on columns of ``df``."""
    return df.withColumn(out, F.call_function(name, *[F.col(c) for c in cols]))


# Most tokens handed back to Spark at a time.
TOKENS_PER_BATCH = 100_000


def tokenize_corpus(df: DataFrame, id_col: str, text_col: str, tokenizer: Callable[[str], list[str]],
                    tagger: Callable[[list[str]], list[str]] | None = None) -> DataFrame:
    """One row per token of each text, produced by the caller's Python tokenizer (and optional tagger).

    Runs with ``mapInArrow`` over batches on the executors; texts are never gathered anywhere.
    """
    id_type = df.schema[id_col].dataType.simpleString()

    def run(batches):
        for batch in batches:
            rows, positions, tokens, tags = [], [], [], []

            def handed(n):
                columns = [batch.column(0).take(pa.array(rows[:n], pa.int32())), pa.array(positions[:n], pa.int32()),
                           pa.array(tokens[:n], pa.string()), pa.array(tags[:n], pa.string())]
                for done in (rows, positions, tokens, tags):
                    del done[:n]
                return pa.RecordBatch.from_arrays(columns, [id_col, "position", "token", "tag"])

            for row, text in enumerate(batch.column(1)):
                found = list(tokenizer(text.as_py())) if text.is_valid else []
                kinds = list(tagger(found)) if tagger else [None] * len(found)
                n = min(len(found), len(kinds))
                rows += [row] * n
                positions += range(n)
                tokens += found[:n]
                tags += kinds[:n]
                while len(tokens) >= TOKENS_PER_BATCH:
                    yield handed(TOKENS_PER_BATCH)
            if tokens:
                yield handed(TOKENS_PER_BATCH)

    return df.select(id_col, text_col).mapInArrow(
        run, f"{id_col} {id_type}, position int, token string, tag string")
