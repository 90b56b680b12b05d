"""Table access and small column helpers that the corpus operators share."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.workspace import work_folder

CHARACTERS_AT_ONCE = 1 << 20


def text_blocks(texts: Iterable[str | None]) -> Iterator[list[str | None]]:
    """Neighbouring texts in blocks of about a million characters; a longer text is a block of its own."""
    block, size = [], 0
    for text in texts:
        length = len(text or "")
        if block and size + length > CHARACTERS_AT_ONCE:
            yield block
            block, size = [], 0
        block.append(text)
        size += length
    if block:
        yield block


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of the folder ``location``."""
    return spark.read.parquet(f"{location.rstrip('/')}/{name}.parquet")


def stored(frame: DataFrame) -> DataFrame:
    """``frame`` written to the session's checkpoint folder, which it is read from ever after.

    A session without such a folder gets one in the work folder.
    """
    context = frame.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(work_folder(frame.sparkSession, "checkpoints"))
    return frame.checkpoint()


def text_key(text: str) -> Column:
    """A hash that tells the texts of rows with the same id apart; 0 for a null text."""
    return F.when(F.col(text).isNull(), F.lit(0).cast("long")).otherwise(F.xxhash64(text))


def free_name(frame: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``frame`` has it."""
    taken = {c.lower() for c in frame.columns}
    while name.lower() in taken:
        name += "_"
    return name


def id_remainder(column: str, divisor: int) -> Column:
    """``crc32`` of the id written as text, modulo ``divisor``: a stable split into folds."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % divisor


def bounded_sample(frame: DataFrame, key: str, rows: int) -> DataFrame:
    """At most ``rows`` rows, the same ones on every run: those whose hashed key is smallest."""
    return frame.orderBy(F.xxhash64(F.lit("sample"), F.col(key)), F.col(key)).limit(rows)
