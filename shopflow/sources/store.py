"""Versioned Parquet tables registered in the Spark catalog.

Spark's built-in Parquet tables cannot be updated in place, so every change to
a table (a patch, an upsert, a truncation, a dropped column) is written as a new
*version*: a fresh folder under the store root. Once it is complete, the catalog
table is switched to it, and the table it replaces stays readable as the previous
version. Files are never overwritten or deleted. A job that dies while writing
leaves the current version in place; one that dies during the switch leaves the
complete new version, which the next access puts in place. A change to a partitioned
table writes only the partitions it touches; the new version shares the other
folders with the version before.

The store root is the session setting ``shopflow.store.root`` when present,
else ``spark.sql.warehouse.dir`` -- on a cluster both name shared storage.
Tables live in the catalog namespace ``shopflow.store.namespace`` (default
``shopflow``).
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import uuid
from collections.abc import Callable
from functools import reduce
from operator import and_
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ROOT_SETTING = "shopflow.store.root"
NAMESPACE_SETTING = "shopflow.store.namespace"

# Catalog names of the version being put in place and of the one it replaced.
NEXT, PREVIOUS = "__next", "__previous"
_NULL_FOLDER = "__HIVE_DEFAULT_PARTITION__"


def version_stamp() -> str:
    """A unique, time-ordered folder name for one version or run."""
    now = _dt.datetime.now(_dt.timezone.utc)
    return now.strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


def store_root(spark: SparkSession) -> str:
    root = spark.conf.get(ROOT_SETTING, None) or spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, naming one under the store root only if unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    target = configured or f"{store_root(spark)}/_checkpoints"
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir() or target


def _folders(rows: DataFrame, parts: list[str]) -> dict[str, str]:
    """Folder of each partition that rows are read from, by its specification in SQL."""
    out = {}
    for folder in {file.rpartition("/")[0] for file in rows.inputFiles()}:
        # Files are listed as URLs, and folder names escape what a path can't hold.
        folder = unquote(folder)
        values = [unquote(step.partition("=")[2]) for step in folder.split("/")[-len(parts):]]
        spec = ", ".join(f"`{c}`=" + ("null" if v == _NULL_FOLDER else "'" + v.replace("'", "\\'") + "'")
                         for c, v in zip(parts, values))
        out[spec] = folder
    return out


class TableStore:
    """Catalog tables in one namespace, each backed by immutable version folders."""

    def __init__(self, spark: SparkSession, namespace: str | None = None, root: str | None = None):
        self.spark = spark
        self.namespace = namespace or spark.conf.get(NAMESPACE_SETTING, "shopflow")
        self.root = (root or store_root(spark)).rstrip("/")

    # -- naming ---------------------------------------------------------------
    def qualified(self, name: str) -> str:
        return f"`{self.namespace}`.`{name}`"

    def new_version_path(self, name: str) -> str:
        return f"{self.root}/{self.namespace}/{name}/v={version_stamp()}"

    # -- namespace ------------------------------------------------------------
    def ensure_namespace(self) -> None:
        if not self.spark.catalog.databaseExists(self.namespace):
            location = f"{self.root}/{self.namespace}/_catalog/{version_stamp()}"
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS `{self.namespace}` LOCATION '{location}'"
            )

    def reset_namespace(self) -> None:
        """Drop the namespace with its tables and create it again.

        Tables are external, so dropping them removes catalog entries only; the
        version folders stay on storage.
        """
        self.spark.sql(f"DROP DATABASE IF EXISTS `{self.namespace}` CASCADE")
        self.ensure_namespace()

    def exists(self, name: str) -> bool:
        self._finish_switch(name)
        return self._registered(name)

    def _registered(self, name: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.namespace}.{name}")

    def _rename(self, old: str, new: str) -> None:
        self.spark.sql(f"ALTER TABLE {self.qualified(old)} RENAME TO {self.qualified(new)}")

    # -- versions -------------------------------------------------------------
    def _switch(self, name: str) -> None:
        """Put the complete table ``<name>__next`` in place of ``name``, keeping the old one as previous."""
        if self._registered(name):
            self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(name + PREVIOUS)}")
            self._rename(name, name + PREVIOUS)
        self._rename(name + NEXT, name)

    def _finish_switch(self, name: str) -> None:
        """Complete a switch that was cut off after the old table had been moved aside."""
        if not self._registered(name) and self._registered(name + NEXT):
            self._rename(name + NEXT, name)

    def _prepare(self, name: str) -> str:
        """Clear the way for a new version of ``name``; return the catalog name to create it under."""
        self.ensure_namespace()
        self._finish_switch(name)
        self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(name + NEXT)}")
        return f"{self.namespace}.{name}{NEXT}"

    def point(self, name: str, path: str, schema: T.StructType) -> None:
        """Make the catalog table ``name`` read the version at ``path``."""
        self.spark.catalog.createTable(self._prepare(name), path=path, source="parquet", schema=schema)
        self._switch(name)

    def _point_parts(self, name: str, path: str, schema: T.StructType, parts: list[str],
                     folders: dict[str, str]) -> None:
        """Make ``name`` read its partitions from ``folders``; new ones would go to ``path``."""
        following = self._prepare(name)
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
        self.spark.sql(f"CREATE TABLE {following} ({columns}) USING parquet "
                       f"PARTITIONED BY ({', '.join(f'`{c}`' for c in parts)}) LOCATION '{path}'")
        if folders:
            added = " ".join(f"PARTITION ({spec}) LOCATION '{folder}'" for spec, folder in folders.items())
            self.spark.sql(f"ALTER TABLE {following} ADD {added}")
        self._switch(name)

    def write_bucketed(self, df: DataFrame, name: str, columns: list[str], buckets: int) -> DataFrame:
        """Write ``df`` as the newest version of ``name``, hash-bucketed and sorted on ``columns``.

        Two tables bucketed on the same join key with the same bucket count
        join without a shuffle, and Spark reads the buckets as its partitions.
        """
        written = f"{name}_{uuid.uuid4().hex}"
        self.ensure_namespace()
        # One task for each bucket, so each bucket is one file however many tasks made the rows.
        (df.repartition(buckets, *columns).write.format("parquet")
         .bucketBy(buckets, *columns).sortBy(*columns)
         .option("path", self.new_version_path(name)).saveAsTable(f"{self.namespace}.{written}"))
        self._prepare(name)
        self._rename(written, name + NEXT)
        self._switch(name)
        return self.table(name)

    def source_table(self, name: str, source: str) -> str:
        """Default name of the table that collects the deliveries of one source folder."""
        return f"{name}_{hashlib.sha1(source.rstrip('/').encode('utf-8')).hexdigest()[:10]}"

    def write(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
        """Write ``df`` as the newest version of table ``name`` and return the stored rows."""
        path = self.new_version_path(name)
        if partition_by:
            df.write.partitionBy(*partition_by).parquet(path)
            written = self.spark.read.schema(df.schema).parquet(path)
            self._point_parts(name, path, df.schema, partition_by, _folders(written, partition_by))
        else:
            df.write.parquet(path)
            self.point(name, path, df.schema)
        return self.table(name)

    def _parts(self, name: str) -> list[str]:
        parts = [c.name for c in self.spark.catalog.listColumns(f"{self.namespace}.{name}") if c.isPartition]
        if not parts:
            raise ValueError(f"{name} has no partitions")
        return parts

    def change_where(self, name: str, condition: Column, change: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Make a new version of a partitioned table in which only partitions with a matching row are written.

        ``change`` takes all rows of those partitions and returns what replaces them. The new version
        points at the folders of the version before for every other partition. If no row matches, the
        version stays as it is.
        """
        current = self.table(name)
        parts = self._parts(name)
        hit = current.where(condition).select(*parts).distinct().collect()
        if not hit:
            return current
        touched = F.lit(False)
        for row in hit:
            touched |= reduce(and_, (F.col(c).eqNullSafe(F.lit(row[c])) for c in parts))
        path = self.new_version_path(name)
        change(current.where(touched)).select(*current.columns).write.partitionBy(*parts).parquet(path)
        kept = _folders(current.where(~touched), parts)
        written = self.spark.read.schema(current.schema).parquet(path)
        self._point_parts(name, path, current.schema, parts, kept | _folders(written, parts))
        return self.table(name)

    def add_partitions(self, name: str, rows: DataFrame) -> DataFrame:
        """Make a new version of a partitioned table with more partitions, which must be new to it."""
        current = self.table(name)
        parts = self._parts(name)
        path = self.new_version_path(name)
        rows.select(*current.columns).write.partitionBy(*parts).parquet(path)
        written = self.spark.read.schema(current.schema).parquet(path)
        self._point_parts(name, path, current.schema, parts, _folders(current, parts) | _folders(written, parts))
        return self.table(name)

    def table(self, name: str) -> DataFrame:
        self._finish_switch(name)
        return self.spark.table(f"{self.namespace}.{name}")

    def previous(self, name: str) -> DataFrame:
        """The version of ``name`` before the current one."""
        return self.spark.table(f"{self.namespace}.{name}{PREVIOUS}")

    def truncate(self, name: str) -> DataFrame:
        """Empty a table, keeping it and its schema: point it at a new empty version."""
        current = self.table(name)
        empty = self.spark.createDataFrame([], current.schema)
        return self.write(empty, name)
