"""Export files read straight from storage, and typing of their text columns.

``read_delimited`` reads pipe-separated export files with Spark's CSV reader: every column is
text, a quoted field may hold the separator (ground names contain commas and pipes), and a
line that does not parse is kept in ``_corrupt_record`` rather than dropped. All files of one
read must have the same columns in the same order; others raise an error. Files that differ are read
apart, or through the raw-line ingestion (``crease.sources.delimited``), which matches columns
by each file's own header.

``conform_matches`` and ``conform_deliveries`` select the stored columns and type them. By
default the casts are strict: Spark's ANSI cast raises on text such as ``NA`` in a number
column, so a bad load fails loudly. With ``lenient=True`` such values become NULL instead.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from crease.sources.tables import DELIVERY_TYPES, MATCH_TYPES

CORRUPT_RECORD = "_corrupt_record"


def read_delimited(spark: SparkSession, path: str, sep: str = "|") -> DataFrame:
    """Export files at ``path`` as text columns named by the header, plus ``_corrupt_record``.

    The header gives the text columns; the corrupt-record column is added to that schema, since
    Spark fills it only when the schema names it. It holds the raw line of a row that does not
    parse (an unclosed quote, a wrong field count), and is NULL otherwise.
    """
    reader = spark.read.option("header", True).option("sep", sep).option("quote", '"')
    header = reader.csv(path).schema
    schema = StructType([*header.fields, StructField(CORRUPT_RECORD, StringType())])
    return (
        reader.schema(schema)
        .option("mode", "PERMISSIVE")
        # Every file's header is held against the schema; by default Spark would go by position.
        .option("enforceSchema", False)
        .option("columnNameOfCorruptRecord", CORRUPT_RECORD)
        .csv(path)
    )


def _typed(name: str, type_name: str, lenient: bool) -> Column:
    column = F.col(name)
    if type_name == "string":
        return column.alias(name)
    if lenient:
        return column.try_cast(type_name).alias(name)
    return column.cast(type_name).alias(name)


def conform(raw: DataFrame, types: Mapping[str, str], lenient: bool = False) -> DataFrame:
    """The columns of ``types`` from ``raw``, in that order and typed; missing columns are NULL."""
    present = set(raw.columns)
    return raw.select(
        *[
            _typed(name, t, lenient) if name in present else F.lit(None).cast(t).alias(name)
            for name, t in types.items()
        ]
    )


def conform_matches(raw: DataFrame, lenient: bool = False) -> DataFrame:
    """The match table's columns, typed."""
    return conform(raw, MATCH_TYPES, lenient)


def conform_deliveries(raw: DataFrame, lenient: bool = False, first_over: int = 1) -> DataFrame:
    """The ball table's columns, typed; overs renumbered to start at 1.

    The game phases count overs 1 to 20. A source that numbers overs from 0 passes
    ``first_over=0`` and each over number is raised by one, so no over is lost.
    """
    typed = conform(raw, DELIVERY_TYPES, lenient)
    if first_over == 1:
        return typed
    return typed.withColumn("over_number", F.col("over_number") + F.lit(1 - first_over))
