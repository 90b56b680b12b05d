"""Tables whose parts are replaced without deleting or rewriting a stored file.

Every write adds a *version*: first the new rows of the parts that changed, then, once all of them
are stored, the list of these parts. Readers take each part from the newest version that lists it.
A write that is cut short lists nothing, so readers keep seeing what was there before it.

What a part holds is summed up in a digest. A part whose digest is already listed is left alone,
so a rerun after a stop does only what is missing. One writer at a time may add versions.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PARTS_SCHEMA = "part string, digest string, version long"


def read_if_stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The Parquet table at ``path``, or no rows when nothing was stored there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def listed_parts(spark: SparkSession, table: str) -> DataFrame:
    """Each ``part`` of the table with its current ``digest`` and ``version``."""
    newest = F.max(F.struct("version", "digest")).alias("newest")
    listed = read_if_stored(spark, f"{table}.parts", PARTS_SCHEMA).groupBy("part").agg(newest)
    return listed.select("part", "newest.digest", "newest.version")


def is_versioned(rows: DataFrame) -> bool:
    """Whether ``rows``, as read from storage, belong to a table of this kind."""
    return {"part", "version"} <= set(rows.columns)


def current_rows(spark: SparkSession, table: str) -> DataFrame:
    """The rows of every part's current version.

    Only folders of versions that are still in use are read. There is one version per write.
    """
    parts = listed_parts(spark, table)
    used = [row["version"] for row in parts.select("version").distinct().collect()]
    return spark.read.parquet(table).where(F.col("version").isin(used)).join(parts, ["part", "version"], "left_semi")


def replace_parts(digests: DataFrame, rows_of: Callable[[DataFrame], DataFrame], table: str) -> None:
    """Store new rows for the parts in ``digests`` (``part``, ``digest``) that are new or changed.

    ``rows_of`` gets these parts and returns their rows, with the column ``part``. The digests are
    stored before the rows are read: input that changes in between is taken up by the next call.
    """
    spark = digests.sparkSession
    version = time.time_ns()
    known = listed_parts(spark, table)
    pending = f"{table}.pending/version={version}"
    digests.select("part", "digest").join(known, ["part", "digest"], "left_anti").write.parquet(pending)
    changed = spark.read.parquet(pending)
    if changed.isEmpty() and not known.isEmpty():
        return
    rows_of(changed).write.parquet(f"{table}/version={version}")
    changed.write.parquet(f"{table}.parts/version={version}")
