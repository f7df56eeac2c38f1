"""Exactly-once keyed tables maintained by Structured Streaming.

A streaming aggregation in update mode emits, per micro-batch, the new value
of every key it touched. :class:`Changelog` appends those rows, tagged with
the batch id, and the current table is the newest row per key. If a
micro-batch is replayed after a failure, Spark recomputes it from the same
offsets and state, so the replay appends identical rows under the same batch
id and the current table does not change: the effect is exactly once, and
nothing is ever deleted or overwritten.

Every :data:`FOLD_BATCHES` batches the log is folded into a snapshot with one
row per key, and a new tail begins. A read takes the newest snapshot and its
tail, so it costs the same however many batches came before.

Append-only outputs (ledgers, alerts, cleaned feeds) use Spark's own file
sink, whose commit log already gives exactly-once files.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from shopflow.sources.store import store_root, version_stamp

BATCH, ATTEMPT = "_batch", "_attempt"
#: Batches between two snapshots of a table.
FOLD_BATCHES = 16
_FOLDS = "fold bigint, folder string"


def stream_root(spark: SparkSession) -> str:
    """Shared folder for stream checkpoints and outputs of this session."""
    configured = spark.conf.get("spark.sql.streaming.checkpointLocation", None)
    return (configured or f"{store_root(spark)}/_streams").rstrip("/")


def fresh_location(spark: SparkSession, job: str) -> str:
    """A new folder for one run of a job (checkpoint and outputs side by side)."""
    return f"{stream_root(spark)}/{job}/{version_stamp()}"


class Changelog:
    """Batch-tagged rows of a keyed table: a snapshot and the batches since; read as newest row per key.

    One process appends to a log at a time, as one streaming query does.
    """

    def __init__(self, spark: SparkSession, path: str, keys: list[str], schema: T.StructType):
        self.spark = spark
        self.path = path
        self.keys = keys
        self.schema = schema
        #: Snapshot folder of each fold, known to the process that appends. The first has none.
        self._folds: dict[int, str | None] | None = None

    def _tagged_schema(self) -> T.StructType:
        return T.StructType(list(self.schema.fields) + [T.StructField(BATCH, T.LongType())])

    def _tail(self, fold: int) -> str:
        return f"{self.path}/tail/{fold}"

    def _read_folds(self) -> dict[int, str | None]:
        if self._folds is not None:
            return self._folds
        try:
            noted = self.spark.read.schema(_FOLDS).parquet(f"{self.path}/folds").collect()
        except AnalysisException:
            noted = []
        return {0: None} | {r.fold: r.folder for r in noted}

    def _begin_tail(self, fold: int) -> None:
        self.spark.createDataFrame([], self._tagged_schema()).write.mode("append").parquet(self._tail(fold))

    def _fold(self, fold: int) -> None:
        """Save the table as it was before this fold's first batch, and begin a tail.

        The snapshot is noted only when all of it is written, and the tail gets its batches only then.
        """
        folder = f"{self.path}/snapshots/{version_stamp()}"
        self.current(fold * FOLD_BATCHES).write.parquet(folder)
        self._begin_tail(fold)
        self.spark.createDataFrame([(fold, folder)], _FOLDS).coalesce(1).write.mode("append") \
            .parquet(f"{self.path}/folds")
        self._folds[fold] = folder

    def append(self, batch: DataFrame, batch_id: int) -> bool:
        """foreachBatch body: append the batch's rows under its id. True if a new snapshot was made."""
        self._folds = self._read_folds()
        fold = batch_id // FOLD_BATCHES
        folded = fold not in self._folds
        if folded:
            self._fold(fold)
        batch.select(*self.schema.fieldNames()).withColumn(BATCH, F.lit(batch_id).cast("bigint")) \
            .write.mode("append").parquet(self._tail(fold))
        return folded

    def stored(self, batch_id: int) -> DataFrame:
        """The rows that a batch appended, read instead of computed again."""
        tail = self._tail(batch_id // FOLD_BATCHES)
        rows = self.spark.read.schema(self._tagged_schema()).parquet(tail).where(F.col(BATCH) == batch_id)
        return rows.dropDuplicates(self.keys).drop(BATCH)

    def ensure(self) -> None:
        """Create the log, so the table can be read before any batch."""
        self._folds = self._read_folds()
        self._begin_tail(max(self._folds))

    def _sources(self, before: int | None = None) -> tuple[str | None, str]:
        """Folders of the newest snapshot (made before batch ``before``) and its tail."""
        folds = self._read_folds()
        fold = max(f for f in folds if before is None or f * FOLD_BATCHES <= before)
        return folds[fold], self._tail(fold)

    def current(self, before: int | None = None) -> DataFrame:
        """Newest row per key (rows of one batch for one key are identical replays).

        ``before`` leaves out that batch and later ones, so a replayed batch starts where it first did.
        """
        snapshot, tail = self._sources(before)
        log = self.spark.read.schema(self._tagged_schema()).parquet(tail)
        if before is not None:
            log = log.where(F.col(BATCH) < before)
        if snapshot:
            log = log.unionByName(self.spark.read.schema(self.schema).parquet(snapshot).withColumn(
                BATCH, F.lit(-1).cast("bigint")))
        values = [c for c in self.schema.fieldNames() if c not in self.keys]
        latest = log.groupBy(*self.keys).agg(
            F.max_by(F.struct(*values), F.col(BATCH)).alias("_v")
        )
        return latest.select(*self.keys, *[F.col(f"_v.{c}").alias(c) for c in values]) \
            .select(*self.schema.fieldNames())

    def newest_sql(self, value: str) -> str:
        """SQL of the newest ``value`` per key, which includes batches appended until the next snapshot."""
        snapshot, tail = self._sources()
        keys = ", ".join(self.keys)
        rows = f"SELECT {keys}, {value}, {BATCH} FROM parquet.`{tail}`"
        if snapshot:
            rows += f" UNION ALL SELECT {keys}, {value}, -1L FROM parquet.`{snapshot}`"
        return f"SELECT {keys}, max_by({value}, {BATCH}) AS {value} FROM ({rows}) GROUP BY {keys}"

    def start(self, stream: DataFrame, checkpoint: str, trigger: dict | None = None,
              output_mode: str = "update",
              apply: Callable[[DataFrame, int], None] | None = None) -> StreamingQuery:
        """Append every batch to the log, or let ``apply`` do so with what it derives from the batch."""
        self.ensure()
        writer = (
            stream.writeStream.outputMode(output_mode)
            .option("checkpointLocation", checkpoint)
            .foreachBatch(apply or self.append)
        )
        return writer.trigger(**(trigger or {"availableNow": True})).start()


class BatchRows:
    """Append-only rows without a key, each micro-batch counted once.

    A replayed batch writes its rows again under a later attempt, and only the newest attempt of a
    batch is read.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark = spark
        self.path = path
        self.schema = schema

    def append(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Write the batch's rows and return them as stored."""
        path = f"{self.path}/{BATCH}={batch_id}/{ATTEMPT}={version_stamp()}"
        rows.select(*self.schema.fieldNames()).write.parquet(path)
        return self.spark.read.schema(self.schema).parquet(path)

    def ensure(self) -> None:
        """Write an empty batch, so the rows can be read before any other."""
        self.append(self.spark.createDataFrame([], self.schema), -1)

    def of(self, batch_id: int) -> DataFrame:
        """The rows of one finished batch."""
        tagged = T.StructType([*self.schema.fields, T.StructField(ATTEMPT, T.StringType())])
        stored = self.spark.read.schema(tagged).parquet(f"{self.path}/{BATCH}={batch_id}")
        newest = stored.agg(F.max(ATTEMPT)).scalar()
        return stored.where(F.col(ATTEMPT) == newest).select(*self.schema.fieldNames())

    def last_batch(self) -> int:
        """Number of the newest batch."""
        tagged = T.StructType([*self.schema.fields, T.StructField(BATCH, T.LongType())])
        folders = self.spark.read.schema(tagged).parquet(self.path).inputFiles()
        return max(int(f.partition(f"/{BATCH}=")[2].partition("/")[0]) for f in folders)

    def rows(self) -> DataFrame:
        """All rows so far."""
        tagged = T.StructType([*self.schema.fields, T.StructField(BATCH, T.LongType()),
                               T.StructField(ATTEMPT, T.StringType())])
        stored = self.spark.read.schema(tagged).parquet(self.path)
        newest = stored.groupBy(BATCH).agg(F.max(ATTEMPT).alias(ATTEMPT))
        # One row for each batch. A shuffle on the batch would put all of its rows in one task.
        return stored.join(F.broadcast(newest), [BATCH, ATTEMPT], "left_semi").select(*self.schema.fieldNames())


def saved_once(spark: SparkSession, path: str, build: Callable[[], DataFrame],
               partition_by: str | None = None) -> str:
    """Folder of a run's opening state: built on the first start, the same on every restart.

    The name of the finished copy is noted only after all of it is written, so a copy that was cut
    off is never read.
    """
    try:
        done = spark.read.schema("version string").parquet(f"{path}/complete").first()
    except AnalysisException:
        done = None
    version = done.version if done else version_stamp()
    if not done:
        writer = build().write
        (writer.partitionBy(partition_by) if partition_by else writer).parquet(f"{path}/{version}")
        spark.createDataFrame([(version,)], "version string").coalesce(1) \
            .write.mode("append").parquet(f"{path}/complete")
    return f"{path}/{version}"


def start_file_sink(stream: DataFrame, path: str, checkpoint: str,
                    trigger: dict | None = None) -> StreamingQuery:
    """Append a stream to a Parquet folder with Spark's exactly-once file sink."""
    return (
        stream.writeStream.format("parquet")
        .outputMode("append")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )
