"""Publishing models as stored tables and views, replaced as one unit.

A stored table is a series of immutable versions below
``<root>/<name>/<version>``. A publish writes a complete new version and only
then creates a small marker ``<root>/<name>/_versions/<version>`` holding the
row count; readers take the newest marker. So a failed or stopped write is
never visible, a reader never sees half a table, and a rebuild replaces rather
than appends. Versions are kept (they are the table's history);
``remove_old_versions`` deletes those that the same run published and replaced.

Markers are written and listed through the Hadoop file system of the path, so
publishing works the same on local disks, HDFS and object stores, and costs
no Spark job. Within the session the current version is also registered as a
temporary view of the same name, so SQL can refer to it.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from transitlake.session import new_run_id, shared_dir


def folder_id(folder: str) -> str:
    """A short name for an input folder, the same in every session."""
    return hashlib.sha256(folder.rstrip("/").encode()).hexdigest()[:16]


class Warehouse:
    """Stored tables below one root folder (a shared, cluster-wide path)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._own: set[tuple[str, str]] = set()  # (table, version) published through this object

    @classmethod
    def default(cls, spark: SparkSession) -> "Warehouse":
        """The warehouse below the session's shared folder."""
        return cls(spark, f"{shared_dir(spark)}/transitlake/warehouse")

    @classmethod
    def for_folder(cls, spark: SparkSession, folder: str, area: str) -> "Warehouse":
        """The warehouse of one input folder and one area of work, so that neither shares table names with others."""
        return cls(spark, f"{cls.default(spark).root}/{area}/{folder_id(folder)}")

    # -- file-system helpers --------------------------------------------------

    def _fs_path(self, path: str):
        jvm = self.spark._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark._jsc.hadoopConfiguration()), p

    def _write_marker(self, path: str, payload: dict) -> None:
        fs, p = self._fs_path(path)
        out = fs.create(p, False)
        try:
            out.write(bytearray(json.dumps(payload).encode("utf-8")))
        finally:
            out.close()

    def _markers(self, name: str) -> list[str]:
        fs, p = self._fs_path(f"{self.root}/{name}/_versions")
        if not fs.exists(p):
            return []
        return sorted(
            s.getPath().getName() for s in fs.listStatus(p) if not s.getPath().getName().startswith(".")
        )

    def _read_marker(self, name: str, version: str) -> dict:
        fs, p = self._fs_path(f"{self.root}/{name}/_versions/{version}")
        stream = fs.open(p)
        try:
            text = self.spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
        return json.loads(text)

    # -- publishing -----------------------------------------------------------

    def publish_table(
        self, df: DataFrame, name: str, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write ``df`` as the next version of table ``name`` and return the stored table."""
        version = new_run_id()
        self._own.add((name, version))
        path = f"{self.root}/{name}/{version}"
        seen = Observation(f"rows_{name}_{version}")
        writer = df.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        rows = int(seen.get.get("rows", 0))
        self._write_marker(
            f"{self.root}/{name}/_versions/{version}",
            {"path": path, "rows": rows, "columns": df.schema.json()},
        )
        stored = self._read_path(path, df.schema)
        stored.createOrReplaceTempView(name)
        return stored

    def replace_partitions(self, df: DataFrame, name: str, partition: str, values: Sequence[str]) -> DataFrame:
        """Replace the rows of table ``name`` whose ``partition`` is one of ``values`` by those of ``df``.

        Only the new rows are written. The other partitions stay in the files
        of earlier versions, to which the new version's marker refers.
        """
        version = new_run_id()
        self._own.add((name, version))
        path = f"{self.root}/{name}/{version}"
        seen = Observation(f"rows_{name}_{version}")
        df.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").partitionBy(partition).parquet(path)
        sources = [{"path": path, "values": sorted(values)}]
        for source in self._sources(name):
            if others := sorted(set(source["values"]) - set(values)):
                sources.append({"path": source["path"], "values": others})
        self._write_marker(
            f"{self.root}/{name}/_versions/{version}",
            {"path": path, "rows": int(seen.get.get("rows", 0)), "columns": df.schema.json(),
             "partition": partition, "sources": sources},
        )
        stored = self.read_table(name, df.schema)
        stored.createOrReplaceTempView(name)
        return stored

    def _sources(self, name: str) -> list[dict]:
        """Where the partitions of the current version of ``name`` are stored."""
        versions = self._markers(name)
        return self._read_marker(name, versions[-1]).get("sources", []) if versions else []

    def remove_old_versions(self, name: str, keep: int = 2) -> list[str]:
        """Delete versions of ``name`` before the newest ``keep``, except files these still refer to.

        Only versions published through this object are touched, never those of
        other runs; returns their names.
        """
        versions = self._markers(name)
        recent = [self._read_marker(name, v) for v in versions[-keep:]] if keep > 0 else []
        used = {s["path"] for marker in recent for s in marker.get("sources", [])} | {m["path"] for m in recent}
        removed = []
        for version in versions[: len(versions) - len(recent)]:
            path = f"{self.root}/{name}/{version}"
            if (name, version) in self._own and path not in used:
                for own in (f"{self.root}/{name}/_versions/{version}", path):
                    fs, p = self._fs_path(own)
                    fs.delete(p, True)
                removed.append(version)
        return removed

    def current(self, name: str) -> tuple[str, int] | None:
        """(path, rows) of the newest published version of ``name``, or None."""
        versions = self._markers(name)
        if not versions:
            return None
        marker = self._read_marker(name, versions[-1])
        return marker["path"], marker["rows"]

    def read_table(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        """The current version of table ``name``."""
        versions = self._markers(name)
        if not versions:
            raise FileNotFoundError(f"table {name} has not been published below {self.root}")
        marker = self._read_marker(name, versions[-1])
        if schema is None:
            schema = T.StructType.fromJson(json.loads(marker["columns"]))
        if "sources" not in marker:
            return self._read_path(marker["path"], schema)
        parts = [self._read_path(s["path"], schema).where(F.col(marker["partition"]).isin(s["values"]))
                 for s in marker["sources"]]
        return reduce(DataFrame.unionByName, parts)

    def _read_path(self, path: str, schema: T.StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def publish_tables(
    warehouse: Warehouse, frames: dict[str, DataFrame], partition_by: Sequence[str] = ()
) -> dict[str, DataFrame]:
    """Publish several independent tables at once; returns the stored tables by name.

    Each table is its own Spark job, submitted from its own thread, so stages
    with few tasks (a small input, a final aggregate) of one table overlap with
    the work of the others instead of leaving executors idle. Each table is
    still replaced as one unit; if any write fails, the error is raised after
    the others finish, and the failed table keeps its previous version.
    """
    if len(frames) <= 1:
        return {name: warehouse.publish_table(df, name, partition_by) for name, df in frames.items()}
    with ThreadPoolExecutor(max_workers=len(frames)) as pool:
        futures = {name: pool.submit(warehouse.publish_table, df, name, partition_by)
                   for name, df in frames.items()}
        return {name: future.result() for name, future in futures.items()}


def publish_view(spark: SparkSession, name: str, sql: str) -> DataFrame:
    """Create or replace the session view ``name`` from a SELECT statement.

    The statement is resolved again at every read, so views over other views
    or tables show later replacements without being republished.
    """
    spark.sql(f"CREATE OR REPLACE TEMP VIEW {name} AS {sql}")
    return spark.table(name)
