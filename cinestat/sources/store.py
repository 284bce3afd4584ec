"""Versioned table store.

Each write of a set of tables goes to a fresh run folder; a small manifest
listing the run's tables and row counts is written only after every table has
been committed.  Readers follow the newest manifest entry per table, so a
stopped or retried run never exposes a partial, mixed or doubled table, and
the store never deletes earlier output (old runs can be vacuumed by the
operator of the cluster).
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

MANIFEST_SCHEMA = StructType(
    [
        StructField("table_name", StringType(), False),
        StructField("row_count", LongType(), False),
        StructField("path", StringType(), False),
        StructField("run_id", StringType(), False),
    ]
)


def shared_root(spark: SparkSession, *parts: str) -> str:
    """A folder under the cluster's shared ``spark.checkpoint.dir``, with its URI scheme.

    Where that setting is absent, the warehouse folder serves, which a cluster
    shares as well.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    base = base or spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_work"
    return "/".join([base.rstrip("/"), *parts])


def new_run_id() -> str:
    """Sortable, unique run id."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


class TableStore:
    """Tables written as immutable run folders plus a manifest."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def manifest_path(self) -> str:
        return f"{self.root}/_manifests"

    def table_path(self, name: str, run_id: str) -> str:
        return f"{self.root}/{name}/run={run_id}"

    def stage(self, name: str, df: DataFrame, run_id: str) -> tuple[str, int, str, str]:
        """Write one table of a run (not yet visible to readers)."""
        path = self.table_path(name, run_id)
        df.write.mode("errorifexists").parquet(path)
        count = self.spark.read.parquet(path).count()
        return (name, count, path, run_id)

    def commit(self, rows: list[tuple[str, int, str, str]], run_id: str) -> DataFrame:
        """Publish staged tables by writing the run's manifest."""
        manifest = self.spark.createDataFrame(rows, MANIFEST_SCHEMA)
        manifest.coalesce(1).write.mode("errorifexists").json(f"{self.manifest_path}/run={run_id}")
        return manifest

    def write(self, tables: dict[str, DataFrame], run_id: str | None = None) -> DataFrame:
        """Write all tables of one run, then commit the run's manifest.

        Returns the committed manifest rows (table_name, row_count, path, run_id).
        """
        run_id = run_id or new_run_id()
        rows = [self.stage(name, df, run_id) for name, df in tables.items()]
        return self.commit(rows, run_id)

    def write_one(self, name: str, df: DataFrame) -> DataFrame:
        """Write one table as its own run and return it read back from storage."""
        written = self.write({name: df}).first()
        return self.spark.read.parquet(written["path"])

    def latest(self) -> DataFrame | None:
        """Newest committed manifest row per table, or None for an empty store."""
        try:
            manifests = self.spark.read.schema(MANIFEST_SCHEMA).json(self.manifest_path)
        except AnalysisException:
            return None
        newest = manifests.groupBy("table_name").agg(
            F.max_by(F.struct("row_count", "path", "run_id"), "run_id").alias("m")
        )
        return newest.select("table_name", "m.row_count", "m.path", "m.run_id")

    def read(self, name: str) -> DataFrame:
        """The current version of a table."""
        latest = self.latest()
        found = None if latest is None else latest.filter(F.col("table_name") == name).take(1)
        if not found:
            raise LookupError(f"table {name!r} has not been written to {self.root}")
        return self.spark.read.parquet(found[0]["path"])
