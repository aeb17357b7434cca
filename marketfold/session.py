"""Session helpers: time zone and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC.

    All timestamps are instants; local (UTC+8) dates and text are derived with
    explicit zone arithmetic, which assumes the session renders in UTC.
    """
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def work_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that must cut lineage or stage a table write beneath it. There is no
    fallback to a machine-local folder: on a cluster that would be wrong.
    """
    named, current = spark.conf.get("spark.checkpoint.dir", None), spark.sparkContext.getCheckpointDir()
    if not named and not current:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    if not current:  # Spark adds a folder of its own below the path each time it is set
        spark.sparkContext.setCheckpointDir(named)
    return (named or current).rstrip("/")


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared work folder."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df):
    """Write ``df`` to the shared checkpoint folder and read it from there.

    Used where one result feeds several branches of a plan, so the upstream
    work (decoding, deduplication) runs once, and the lineage is cut at a
    reliable copy that survives the loss of executors.
    """
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)
