"""Versioned Parquet tables: replace a table by publishing a new version.

A table lives in a folder.  Each write goes to a fresh version folder inside
it and is published afterwards by a small manifest; readers open the newest
published version.  Replacing a table therefore never deletes or rewrites the
data a reader may be using, a failed write publishes nothing, and rerunning a
job simply publishes another version.  Old versions are left in place for the
operator to expire.

Scratch and output folders for the jobs are taken from the session's
``spark.checkpoint.dir``, the shared folder the cluster names for reliable
checkpoints, never from a machine-local temporary folder.
"""

from __future__ import annotations

import hashlib
import re
import time
import uuid
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MANIFESTS = "_manifests"

R = TypeVar("R")

_MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("version", T.StringType()),
        T.StructField("tables", T.ArrayType(T.StringType())),
        T.StructField("written_at", T.StringType()),
    ]
)


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as set on the session."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder shared by all executors"
        )
    return root.rstrip("/")


def new_version() -> str:
    """A version id that sorts in creation order."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def source_root(spark: SparkSession, source_dir: str) -> str:
    """Stable folder under the shared root for the tables built from one source.

    Staging, quarantine and warehouse tables built from the same landed
    folder live here, so each run publishes a new version that replaces the
    previous one.  The name is readable and unique per source path.
    """
    path = source_dir.rstrip("/")
    name = re.sub(r"[^A-Za-z0-9_.-]", "_", path.rsplit("/", 1)[-1]) or "source"
    digest = hashlib.sha1(path.encode("utf-8")).hexdigest()[:10]
    return f"{shared_root(spark)}/countyscope/sources/{name}-{digest}"


def run_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared root for one run of one job."""
    return f"{shared_root(spark)}/countyscope/{label}-{new_version()}"


def publish(spark: SparkSession, root: str, version: str, tables: Sequence[str]) -> None:
    """Record that ``version`` of ``tables`` under ``root`` is complete."""
    row = [(version, list(tables), time.strftime("%Y-%m-%dT%H:%M:%SZ", time.gmtime()))]
    spark.createDataFrame(row, _MANIFEST_SCHEMA).coalesce(1).write.mode(
        "errorifexists"
    ).json(f"{root}/{MANIFESTS}/{version}")


def find_latest_version(spark: SparkSession, root: str) -> str | None:
    """Newest published version under ``root``, or None when nothing is published."""
    try:
        manifests = spark.read.schema(_MANIFEST_SCHEMA).json(f"{root}/{MANIFESTS}/*")
        row = manifests.agg(F.max("version").alias("v")).first()
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err):
            return None
        raise
    return None if row is None else row["v"]


def latest_version(spark: SparkSession, root: str) -> str:
    """Newest published version under ``root``; fails when there is none."""
    version = find_latest_version(spark, root)
    if version is None:
        raise FileNotFoundError(f"no published version under {root}")
    return version


def write_table(
    df: DataFrame,
    root: str,
    partition_by: Sequence[str] = (),
    version: str | None = None,
) -> str:
    """Write ``df`` as a new version of the table at ``root`` and publish it.

    Returns the folder of the written version, so the writer can read back
    exactly what it wrote even while other runs publish newer versions.
    """
    version = version or new_version()
    path = f"{root}/{version}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    publish(df.sparkSession, root, version, ["."])
    return path


def read_table(spark: SparkSession, root: str) -> DataFrame:
    """Read the newest published version of the table at ``root``."""
    return spark.read.parquet(f"{root}/{latest_version(spark, root)}")


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to a fresh folder under the shared root and read it back.

    Cuts the lineage like a reliable checkpoint, computes the plan exactly
    once, and stores it as compressed columnar Parquet.  A lost executor
    rereads the written files instead of recomputing from the sources.
    """
    spark = df.sparkSession
    path = run_folder(spark, label)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def run_together(steps: Mapping[str, Callable[[], R]], max_parallel: int = 4) -> dict[str, R]:
    """Run independent Spark actions at the same time from driver threads.

    Each step submits its own Spark jobs; running them together lets the
    scheduler fill executors that one small job would leave idle.  The first
    failure is raised after all steps have finished.
    """
    if len(steps) <= 1:
        return {name: step() for name, step in steps.items()}
    with ThreadPoolExecutor(max_workers=min(max_parallel, len(steps))) as pool:
        futures = {name: pool.submit(step) for name, step in steps.items()}
        return {name: f.result() for name, f in futures.items()}
