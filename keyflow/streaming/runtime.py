"""Running streaming queries and reading their published tables."""

from __future__ import annotations

import zlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from keyflow.sinks.ledger import Kept, Ledger

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": ROCKSDB_PROVIDER,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def prefer_rocksdb_state(spark: SparkSession) -> None:
    """Use the RocksDB state store unless the session chose a provider.

    Per-key state (dedupe keys, aggregates, user state) then lives off-heap
    and on local disk with incremental checkpoints, which keeps large state
    and many keys per batch cheap.  A checkpoint keeps the provider it was
    created with; this only affects queries started afterwards.
    """
    for k, v in STATE_CONF.items():
        if spark.conf.get(k, None) is None:
            spark.conf.set(k, v)


def start(df: DataFrame, name: str, checkpoint: str, *, sink: str | None = None,
          mode: str = "append", partition_by: list[str] | None = None,
          batch_fn: Callable[[DataFrame, int], None] | None = None,
          available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Start a query writing to a Parquet ``sink`` or through ``batch_fn``.

    The checkpoint holds the source offsets, the operator state and the
    commit log; restarting with the same checkpoint resumes after the last
    committed batch.  The query is named after ``name`` and its checkpoint, so
    the same job has the same name in every run.
    """
    prefer_rocksdb_state(df.sparkSession)
    w = df.writeStream.queryName(f"{name}-{zlib.crc32(checkpoint.encode()):08x}").option("checkpointLocation", checkpoint).outputMode(mode)
    if batch_fn is not None:
        w = w.foreachBatch(batch_fn)
    else:
        w = w.format("parquet").option("path", sink)
        if partition_by:
            w = w.partitionBy(*partition_by)
    if processing_time:
        w = w.trigger(processingTime=processing_time)
    elif available_now:
        w = w.trigger(availableNow=True)
    return w.start()


def run_to_end(*queries: StreamingQuery, timeout_s: float | None = None) -> None:
    """Wait for bounded (``availableNow``) queries to finish; re-raise failures."""
    for q in queries:
        q.awaitTermination(timeout_s)
        if q.exception() is not None:
            raise q.exception()


def run_for_state(batch: DataFrame) -> None:
    """Run a batch whose output is committed already: its operators still have to bring their state up to date."""
    batch.write.format("noop").mode("overwrite").save()


class UpdatedTable:
    """A table published as updates: each micro-batch gives the new rows of the keys it changed.

    A batch that is run again after a failure finds its commit in the ledger and
    changes nothing.  Merged folders keep one row per key, so reading the table
    costs as much as it is large, however long the job has run.
    """

    def __init__(self, spark: SparkSession, path: str, key: list[str], schema: str):
        self.key, self.columns = key, T.StructType.fromDDL(schema).names
        self.ledger = Ledger(spark, path, {"updates": Kept(f"{schema}, batch_id long", self._latest)})

    def _latest(self, updates: DataFrame) -> DataFrame:
        rest = [c for c in updates.columns if c not in self.key]
        last = updates.groupBy(*self.key).agg(F.max_by(F.struct(*rest), "batch_id").alias("r"))
        return last.select(*self.key, *[F.col(f"r.{c}").alias(c) for c in rest])

    def publish(self, batch: DataFrame, batch_id: int) -> None:
        """The ``foreachBatch`` function of the job."""
        if not self.ledger.commit(batch_id + 1, {"updates": batch.withColumn("batch_id", F.lit(batch_id).cast("long"))}):
            run_for_state(batch)

    def read(self) -> DataFrame:
        return self._latest(self.ledger.read("updates")).select(*self.columns)
