"""Intermediate tables of one run, kept in the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countyscope.sources.store import run_folder

BROADCAST_BYTES = 32 << 20
#: Deletes the shuffle files of a query when it ends.
CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Scratch:
    """Writes tables once, so that every reader shares one computation.

    Tables are Parquet under the session's ``spark.checkpoint.dir``; a lost
    executor rereads them instead of recomputing their plan.  ``drop`` removes
    a table that this object wrote, as soon as nothing reads it any more.
    """

    def __init__(self, spark: SparkSession, label: str):
        self.spark = spark
        self.root = run_folder(spark, label)
        self._paths: dict[int, tuple[DataFrame, str]] = {}
        self._written = 0

    def save(self, df: DataFrame) -> DataFrame:
        """Write ``df`` and return it as a scan of what was written.

        Nothing reads the shuffle files of the write again, so they go when it
        ends.
        """
        self._written += 1
        path = f"{self.root}/{self._written:04d}"
        previous = self.spark.conf.get(CLEAN_UP, None)
        self.spark.conf.set(CLEAN_UP, "true")
        try:
            df.write.option("compression", "zstd").parquet(path)
        finally:
            if previous is None:
                self.spark.conf.unset(CLEAN_UP)
            else:
                self.spark.conf.set(CLEAN_UP, previous)
        out = self.spark.read.schema(df.schema).parquet(path)
        self._paths[id(out)] = (out, path)
        return out

    def drop(self, *tables: DataFrame) -> None:
        """Delete tables written by ``save`` of this object."""
        for table in tables:
            _, path = self._paths.pop(id(table))
            jvm_path = self.spark._jvm.org.apache.hadoop.fs.Path(path)
            jvm_path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(jvm_path, True)


def small_side(table: DataFrame, row_bytes: int, counted: DataFrame | None = None) -> DataFrame:
    """Mark a stored table for broadcast if its counted rows fit a fixed size.

    If the table holds the rows of another one in lists, ``counted`` is that
    other one.  Beyond ``BROADCAST_BYTES`` the table is returned as it is, and
    the join shuffles both sides.
    """
    rows = (table if counted is None else counted).count()
    return F.broadcast(table) if rows * row_bytes <= BROADCAST_BYTES else table
