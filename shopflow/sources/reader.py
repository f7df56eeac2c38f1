"""Reading the raw tables: one Parquet file or folder per table under a base folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from shopflow.sources.schemas import TABLES


class SchemaMismatch(ValueError):
    """A stored file does not carry the columns and types its table declares."""


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def _comparable(schema: T.StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def check_schema(spark: SparkSession, base_dir: str, name: str) -> None:
    """Compare a file's own schema (footer metadata only, no data read) with the declared one."""
    found = spark.read.parquet(table_path(base_dir, name)).schema
    declared = TABLES[name]
    if _comparable(found) != _comparable(declared):
        raise SchemaMismatch(
            f"{name}: file has {_comparable(found)}, declared {_comparable(declared)}"
        )


def read_table(spark: SparkSession, base_dir: str, name: str, *, strict: bool = False) -> DataFrame:
    """Read one raw table with its declared schema.

    The declared schema is handed to the reader, so Spark plans column pruning
    and filter pushdown against it without sampling files. With ``strict`` the
    file footer is compared first and a mismatch raises :class:`SchemaMismatch`.
    """
    if strict:
        check_schema(spark, base_dir, name)
    return spark.read.schema(TABLES[name]).parquet(table_path(base_dir, name))


class Tables:
    """Lazy access to the raw tables of one base folder: ``Tables(spark, d).invoices``."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return read_table(self.spark, self.base_dir, name)
        raise AttributeError(name)

    def stream(self, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
        """Read a table as a file stream with its declared schema.

        The path is a glob, so the table may be one file or a folder into
        which new files land; each new file is picked up once.
        """
        reader = self.spark.readStream.schema(TABLES[name])
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return reader.parquet(table_path(self.base_dir, name) + "*")


class CatalogTables:
    """The same access as :class:`Tables`, over tables loaded into a catalog namespace."""

    def __init__(self, spark: SparkSession, namespace: str):
        self.spark = spark
        self.namespace = namespace

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return self.spark.table(f"`{self.namespace}`.`{name}`")
        raise AttributeError(name)
