"""JSON-lines ingestion with a quarantine for unparsable lines.

Lines are read as text and parsed with ``from_json`` against a declared schema,
so a corrupt line never fails the job and never needs a second scan: the same
pass yields the parsed rows and the rejects.  Leaf values are parsed as text and
cast afterwards, so a badly typed value nulls one field instead of the record.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

CORRUPT = "_corrupt_record"
# one JSON object, optionally followed by one comma
ONE_OBJECT = r"(?s)^\s*\{.*\}\s*,?\s*$"


def strip_trailing_comma(col: Column) -> Column:
    return F.regexp_replace(col, r",\s*$", "")


def with_string_leaves(schema: T.StructType) -> T.StructType:
    """The same shape with every leaf field as a string."""
    def conv(dt):
        if isinstance(dt, T.StructType):
            return T.StructType([T.StructField(f.name, conv(f.dataType), True) for f in dt.fields])
        if isinstance(dt, T.ArrayType):
            return T.ArrayType(conv(dt.elementType), True)
        return T.StringType()
    return conv(schema)


def single_value(text: Column) -> Column:
    """Whether a text holds exactly one JSON value: Spark's parser ignores what follows the first."""
    return F.coalesce(F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1, F.lit(False))


def parse_json_objects(df: DataFrame, text_col: str, schema: T.StructType,
                       parsed_col: str = "j", ok_col: str = "parsable") -> DataFrame:
    """Add ``parsed_col`` (struct of ``schema``) and ``ok_col`` (boolean).

    A line is parsable when it holds one JSON object, optionally followed by one
    comma, and Spark's parser accepts it.
    """
    sch = T.StructType(list(schema.fields) + [T.StructField(CORRUPT, T.StringType(), True)])
    text = F.col(text_col)
    parsed = F.from_json(strip_trailing_comma(text), sch,
                         {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT})
    return (df.withColumn(parsed_col, parsed)
              .withColumn(ok_col, F.coalesce(text.rlike(ONE_OBJECT) & single_value(strip_trailing_comma(text)) & F.col(f"{parsed_col}.{CORRUPT}").isNull(),
                                             F.lit(False))))


def split_corrupt_records(df: DataFrame, ok_col: str = "parsable") -> tuple[DataFrame, DataFrame]:
    """(parsable rows, unparsable rows) of a frame from :func:`parse_json_objects`."""
    return df.where(F.col(ok_col)), df.where(~F.col(ok_col))


def read_json(spark, path: str, schema: T.StructType | None = None, multi_line: bool = False) -> DataFrame:
    """JSON files as a table: declared schema by default, inference when none is given."""
    reader = spark.read.option("multiLine", multi_line)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def infer_json_schema(spark, texts: DataFrame, text_col: str, staging_dir: str) -> T.StructType:
    """Infer one schema from a column of JSON texts with Spark's distributed inference.

    The texts are staged as text files and read back with the JSON reader, so the
    inference pass runs in the JVM over every row (no sampling) and only the merged
    schema reaches the driver.
    """
    texts.select(F.col(text_col).alias("value")).write.mode("overwrite").text(staging_dir)
    return spark.read.option("samplingRatio", 1.0).json(staging_dir).schema


# Names of JSON types that a table column can't have, with the column's type instead.
_COLUMN_TYPES = {"OBJECT": "STRUCT", "VARIANT": "STRING", "VOID": "STRING"}


def json_schema_of(texts: DataFrame, text_col: str) -> str:
    """The schema, as DDL, that all JSON texts of a column have together.

    Every task merges the types of its own texts, so nothing is staged or sampled.  Fields of several
    types become strings, and so do those that are always null.  Texts that aren't JSON don't count.
    """
    found = texts.agg(F.schema_of_variant_agg(F.try_parse_json(text_col))).first()[0]
    return re.sub(r"`(?:[^`]|``)*`|\b(?:OBJECT|VARIANT|VOID)\b(?!:)", lambda m: _COLUMN_TYPES.get(m.group(), m.group()), found)


def json_responses_to_table(responses: DataFrame, body_col: str) -> DataFrame:
    """A table from the JSON bodies of web responses, one row for each, with columns and types found from all of them.

    A body may span lines.  Fetching is the caller's job.
    """
    return responses.select(F.from_json(F.col(body_col), json_schema_of(responses, body_col)).alias("r")).select("r.*")


def canonical_keys(text: Column, names: list[str]) -> Column:
    """Rewrite object keys that equal one of ``names`` ignoring case to that exact spelling.

    Only lines holding such a key in another spelling are rewritten: a single
    guard pattern (canonical spellings excluded by a look-ahead) selects them, so
    ordinary lines cost one scan.
    """
    canonical = "|".join(f'{n}"' for n in names)
    loose = "|".join(names)
    guard = f'"(?!(?:{canonical}))(?i:{loose})"\\s*:'
    fixed = text
    for n in names:
        fixed = F.regexp_replace(fixed, f'"(?i:{n})"(\\s*):', f'"{n}"$1:')
    return F.when(text.rlike(guard), fixed).otherwise(text)
