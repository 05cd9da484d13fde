"""Session-level helpers: the shared work folder, lineage cuts and checked broadcasts."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Most rows and bytes of a join side that is broadcast to every executor.
DEFAULT_BROADCAST_ROWS = 2_000_000
BROADCAST_BYTES = 256 * 1024 * 1024


def work_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Jobs write scratch tables and streaming checkpoints below it. On a cluster
    it must be on storage every executor can reach, so it is never invented
    there; a session within one process without the setting gets a fresh
    folder of its own.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by the cluster"
            )
        path = tempfile.mkdtemp(prefix="run-")
        spark.sparkContext.setCheckpointDir(path)
    return str(path).rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder below the work folder, unique to this call."""
    return f"{work_dir(spark)}/pricetide/{name}-{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as Parquet below the shared checkpoint folder and
    read it back, so lost executors recompute from there instead of from the
    sources. Unlike an RDD checkpoint, the written table carries size
    statistics (the planner sees a small dimension as small) and later reads
    prune its columns."""
    spark = df.sparkSession
    path = scratch_path(spark, "stage")
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def fits(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows; reads at most max_rows + 1."""
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only after checking its size; larger sides
    are left to a shuffle join (with adaptive skew handling)."""
    width = F.length(F.to_json(F.struct(*df.columns)))
    rows, size = df.limit(max_rows + 1).agg(F.count("*"), F.coalesce(F.sum(width), F.lit(0))).first()
    return F.broadcast(df) if rows <= max_rows and size <= BROADCAST_BYTES else df
