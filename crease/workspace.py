"""Where jobs keep what they write: cleaned tables, published reports, stream state.

Jobs never write next to their inputs. Output goes under a *work folder*: the one a caller
passes, or else a ``crease`` folder inside the shared checkpoint folder that the cluster names
in ``spark.checkpoint.dir``. A cluster without one is an error. A local session has only one
machine, so there the warehouse folder will do. Nothing that an earlier run stored is deleted.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str | None:
    """The session's shared checkpoint folder, if one is configured."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    return root or None


def shared_root(spark: SparkSession) -> str | None:
    """The checkpoint folder; in a local session without one, the warehouse folder."""
    root = checkpoint_root(spark)
    if root is None and spark.sparkContext.master.startswith("local"):
        root = spark.conf.get("spark.sql.warehouse.dir", None)
    return root


def work_folder(spark: SparkSession, name: str, base: str | None = None, key: str | None = None) -> str:
    """Folder for job ``name``: ``<base>/<name>``, with ``base`` defaulting to the checkpoint dir.

    With ``key`` (the input location, say) the folder gets a digest of it as a last level, so
    runs over different inputs never share state or output.
    """
    if key is not None:
        name = f"{name}/{hashlib.sha1(key.rstrip('/').encode()).hexdigest()[:12]}"
    if base is None:
        root = shared_root(spark)
        if root is None:
            raise ValueError("no output folder: pass one, or set spark.checkpoint.dir to a shared folder")
        base = f"{root.rstrip('/')}/crease"
    return f"{base.rstrip('/')}/{name}"


def new_folder(spark: SparkSession, name: str, base: str | None = None) -> str:
    """A work folder that no other run uses."""
    return work_folder(spark, f"{name}/{uuid.uuid4().hex}", base)


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder when the Spark context has one.

    Spark sets that folder from ``spark.checkpoint.dir`` when the session starts. Without it the
    plan stays as it is, and steps that read it twice may compute it twice.
    """
    if df.sparkSession.sparkContext.getCheckpointDir():
        return df.checkpoint(eager=True)
    return df
