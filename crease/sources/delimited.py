"""Ingestion of pipe-delimited export files that arrive as raw lines.

Each export file is a pipe-separated table with a header line first. Files of different loads
differ in their column order and set, so columns are matched by the header's names, per file.

The whole parse is built from Spark's own string functions: a Java regular expression checks
each line and ``regexp_extract_all`` splits it into fields, so every line is parsed inside the
JVM, in parallel, with no Python on the executors. Headers are one row per file, joined to the
lines of their file.

Line rules:

* line 1 of a file is its header, without a leading U+FEFF; one trailing CR is dropped from
  every line; blank lines and copies of the header are skipped;
* fields split on ``|``; a field opening with ``"`` ends at the next ``"`` followed by ``|`` or
  the line end, and loses those two quotes; other quotes stay;
* a line with an unclosed quote, or with a field count unlike the header's, is rejected, and so
  is every line of a file that has no line 1;
* empty fields are NULL, ``NA`` stays text, text is not trimmed; numbers and dates that do not
  parse become NULL without rejecting the line.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crease.sources import versions
from crease.sources.tables import DELIVERY_TYPES, MATCH_TYPES

# One field: a quoted field that closes before a separator or the line end, or an unquoted one.
# The repetitions are possessive: they never step back, so a field may be of any length.
_QUOTED = r'"[^"]*+(?:"(?!\||\z)[^"]*+)*+"(?=\||\z)'
_UNQUOTED = r'[^"|][^|]*|'
_FIELD = rf"(?:{_QUOTED}|{_UNQUOTED})"
# A well-formed line is a sequence of fields separated by pipes.
_WELL_FORMED = rf"^{_FIELD}(?:\|{_FIELD})*+\z"
# Each match starts at the line start or right after a separator, and captures one field.
_EACH_FIELD = rf"(?:^|(?<=\|))({_QUOTED}|{_UNQUOTED})"

REASON_UNCLOSED = "unclosed quote"
REASON_FIELD_COUNT = "field count"

# Header names that fill a differently named column.
HEADER_SYNONYMS = {"over_number": ("over_number", "over")}

_INTEGER = r"^ *[+-]?[0-9]+ *$"
_DECIMAL = r"^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *$"
_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _fields(text: Column) -> Column:
    raw = F.regexp_extract_all(text, F.lit(_EACH_FIELD), 1)
    return F.transform(raw, lambda f: F.when(f.startswith('"'), f.substr(F.lit(2), F.length(f) - 2)).otherwise(f))


def _of_files(lines: DataFrame, markers: tuple[str, ...]) -> DataFrame:
    """The lines of files whose name contains one of ``markers``."""
    return lines.filter(reduce(or_, [F.col("file_name").contains(m) for m in markers]))


def classify_lines(lines: DataFrame, *markers: str) -> DataFrame:
    """Parse the lines of files whose name contains one of ``markers``.

    Returns one row per data line (header, blank and repeated-header lines removed) with
    ``file_name``, ``line_no``, the original ``line``, the ``header`` and ``fields`` arrays and
    ``reason``: NULL for an accepted line, else why it is rejected.
    """
    selected = _of_files(lines, markers).select(
        "file_name", "line_no", "line", F.regexp_replace("line", r"\r\z", "").alias("text")
    )
    headers = selected.filter(F.col("line_no") == 1).select(
        "file_name", F.regexp_replace("text", r"^\x{FEFF}", "").alias("header_text")
    )
    headers = headers.select("file_name", "header_text", _fields(F.col("header_text")).alias("header"))
    data = (
        selected.filter(F.col("line_no") > 1)
        .join(headers, "file_name", "left")
        .filter((F.col("text") != "") & ~F.col("text").eqNullSafe(F.col("header_text")))
    )
    # A line without a quote is always well formed and splits on every pipe; only lines with a
    # quote need the regular expressions.
    text = F.col("text")
    quoted = text.contains('"')
    well_formed = ~quoted | text.rlike(_WELL_FORMED)
    parsed = data.withColumn("fields", F.when(~quoted, F.split(text, r"\|", -1)).when(well_formed, _fields(text)))
    reason = (
        F.when(~well_formed, F.lit(REASON_UNCLOSED))
        .when(F.col("header").isNull() | (F.size("fields") != F.size("header")), F.lit(REASON_FIELD_COUNT))
    )
    return parsed.withColumn("reason", reason).drop("text", "header_text")


def _field(name: str) -> Column:
    """The text of column ``name`` of an accepted line, by header position; '' becomes NULL."""
    positions = [F.array_position("header", alias) for alias in HEADER_SYNONYMS.get(name, (name,))]
    position = positions[0]
    for other in positions[1:]:
        position = F.when(position > 0, position).otherwise(other)
    # ``get`` is 0-based and gives NULL outside the array, so a missing column (position 0) is NULL.
    value = F.get("fields", (position - 1).cast("int"))
    return F.when(value != "", value)


def _typed(text: Column, type_name: str) -> Column:
    """``text`` as ``type_name``; text that does not parse becomes NULL."""
    if type_name in ("int", "bigint"):
        return F.when(text.rlike(_INTEGER), F.trim(text).try_cast(type_name))
    if type_name == "double":
        return F.when(text.rlike(_DECIMAL), F.trim(text).try_cast("double"))
    if type_name == "date":
        return F.when(text.rlike(_DATE), F.try_to_date(text, "yyyy-MM-dd"))
    return text


def _text_column(name: str) -> str:
    return f"_text_{name}"


def _with_field_texts(classified: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """``classified`` plus the text of each column of ``types``, looked up once per line.

    The casts read these columns in a later projection, so each field is found once rather
    than once per use inside every cast; that keeps the generated code small.
    """
    return classified.select("*", *[_field(name).alias(_text_column(name)) for name in types])


def typed_rows(classified: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Accepted lines as typed rows: ``file_name``, ``line_no`` and the columns of ``types``."""
    accepted = _with_field_texts(classified.filter(F.col("reason").isNull()), types)
    return accepted.select(
        "file_name", "line_no", *[_typed(F.col(_text_column(name)), t).alias(name) for name, t in types.items()]
    )


def rejected_rows(classified: DataFrame) -> DataFrame:
    """Rejected lines: file, line number, the original text and the reason."""
    return classified.filter(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")


def parse_match_files(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed match rows, rejected lines) of the ``/matches_`` export files."""
    classified = classify_lines(lines, "/matches_")
    return typed_rows(classified, MATCH_TYPES), rejected_rows(classified)


def parse_delivery_files(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed ball rows, rejected lines) of the ``/deliveries_`` export files."""
    classified = classify_lines(lines, "/deliveries_")
    return typed_rows(classified, DELIVERY_TYPES), rejected_rows(classified)


def rejected_source_lines(lines: DataFrame) -> DataFrame:
    """Rejected lines of both kinds of export file, each once."""
    return rejected_rows(classify_lines(lines, "/matches_", "/deliveries_"))


def parsed_lines(classified: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Every data line once, ready to store in one pass.

    An accepted line carries its typed columns; a rejected one its original text and reason. One
    write stores both, instead of parsing the lines once per side.
    """
    accepted = F.col("reason").isNull()
    return _with_field_texts(classified, types).select(
        "file_name",
        "line_no",
        *[F.when(accepted, _typed(F.col(_text_column(name)), t)).alias(name) for name, t in types.items()],
        F.when(~accepted, F.col("line")).alias("line"),
        "reason",
    )


def load_files(lines: DataFrame, marker: str, types: Mapping[str, str], table: str) -> None:
    """Add the export files marked by ``marker`` to the stored table ``table``.

    A file that was loaded before with the same lines is not parsed again. One that is delivered
    again with other lines replaces all it had, accepted and rejected lines alike.
    """
    chosen = _of_files(lines, (marker,))
    line_sum = F.sum(F.xxhash64("line_no", "line").cast("decimal(20,0)"))
    digests = chosen.groupBy(F.col("file_name").alias("part")).agg(F.concat_ws(":", F.count("*"), line_sum).alias("digest"))

    def rows_of(files: DataFrame) -> DataFrame:
        changed = chosen.join(files.select(F.col("part").alias("file_name")), "file_name", "left_semi")
        return parsed_lines(classify_lines(changed, marker), types).withColumn("part", F.col("file_name"))

    versions.replace_parts(digests, rows_of, table)
