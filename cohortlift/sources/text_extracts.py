"""Load ride extracts that arrive as delimited text, one per month.

Each extract is a file or a folder of files with a header. Names in a header
may have spaces around them, and the columns may stand in any order. A value
that is absent is null; a quoted empty text is empty.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlift.sources.scans import union_extracts
from cohortlift.sources.tables import RIDE_SCHEMA, SchemaError

#: Stands for an absent value while a file is read. No text holds it: U+FDD0 isn't a character.
ABSENT = "\ufdd0"
#: Quotes are doubled inside quoted texts, and spaces belong to the values.
TEXT_FORMAT = {
    "header": True,
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def strictly_typed(name: str, kind: T.DataType) -> Column:
    """A text column as ``kind``; text that isn't such a value ends the job instead of becoming null."""
    text = F.col(name)
    if isinstance(kind, T.StringType):
        return text
    value = text.try_cast(kind)
    if isinstance(kind, T.LongType):
        value = F.when(text.rlike("^[+-]?[0-9]+$"), value)
    problem = F.concat(F.lit(f"{name} is not a {kind.simpleString()}: "), text)
    return F.when(text.isNull() | value.isNotNull(), value).otherwise(F.raise_error(problem).cast(kind)).alias(name)


def read_text_extract(spark: SparkSession, path: str, schema: T.StructType = RIDE_SCHEMA) -> DataFrame:
    """One extract under ``schema``; columns that the schema doesn't name are left out."""
    raw = spark.read.options(**TEXT_FORMAT, multiLine=True, nullValue=ABSENT).csv(path)
    names = [name.strip() for name in raw.columns]
    missing = [name for name in schema.names if name not in names]
    if missing:
        raise SchemaError(f"{path} lacks required column(s): {', '.join(missing)}")
    twice = [name for name in schema.names if names.count(name) > 1]
    if twice:
        raise SchemaError(f"{path} has column(s) more than once: {', '.join(twice)}")
    return raw.toDF(*names).select(*[strictly_typed(f.name, f.dataType).alias(f.name) for f in schema])


def load_text_extracts(spark: SparkSession, extracts: Mapping[str | None, str]) -> DataFrame:
    """All extracts in one table, repeats kept. ``extracts`` names each month's path; ``source_month`` tells it."""
    months = [
        read_text_extract(spark, path).withColumn("source_month", F.lit(month).cast("string"))
        for month, path in extracts.items()
    ]
    if not months:
        return spark.createDataFrame([], T.StructType([*RIDE_SCHEMA, T.StructField("source_month", T.StringType())]))
    return union_extracts(*months)
