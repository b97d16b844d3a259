"""Session helpers: shared storage locations and checkpoints."""

from __future__ import annotations

import hashlib
import weakref

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and job outputs.

    It is the session's ``spark.checkpoint.dir``, else the SQL warehouse
    directory; both are settings meant to name storage that every executor
    can reach, so the folder is the same in every session with those settings.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.sql.warehouse.dir")
    return base.rstrip("/")


def output_path(spark: SparkSession, name: str, source: str | None = None) -> str:
    """Default location of a named job output below :func:`shared_dir`.

    With ``source`` (the folder a job reads), the location also depends on a
    digest of it, so jobs over different inputs never share state or targets.
    """
    base = f"{shared_dir(spark)}/shoplens/{name}"
    if source is None:
        return base
    digest = hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:12]
    return f"{base}/{digest}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``DataFrame.checkpoint`` at the shared folder if the context has no folder yet."""
    try:
        sc = spark.sparkContext
    except Exception:
        # Sessions without a local SparkContext (Spark Connect) keep it server-side.
        return
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(f"{shared_dir(spark)}/shoplens/_rdd")


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


# Per-session memory of facts about immutable inputs (table reads).
_MEMO: "weakref.WeakKeyDictionary[SparkSession, dict]" = weakref.WeakKeyDictionary()


def session_memo(spark: SparkSession) -> dict:
    """A dictionary that lives as long as ``spark``, for facts about its inputs."""
    memo = _MEMO.get(spark)
    if memo is None:
        memo = _MEMO[spark] = {}
    return memo
