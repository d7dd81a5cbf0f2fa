"""Run streaming queries that merge their micro-batches into stored tables.

On restart, Spark replays the uncommitted micro-batch. All merges here are keyed and idempotent,
so a replay neither duplicates nor drops rows. No job sets a watermark: late data is always
processed, and the resulting state is kept on disk.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from hireloom.runtime import scratch_scope
from hireloom.sources.keyed_table import DerivedTable, KeyedTable

_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


@dataclass(frozen=True)
class StreamJob:
    """A running streaming query, its target table and an optional table of rejected rows."""

    query: StreamingQuery
    table: KeyedTable | DerivedTable
    rejected: KeyedTable | None = None

    def finish(self) -> DataFrame:
        """Wait for the query to terminate and return the contents of the target table."""
        self.query.awaitTermination()
        return self.table.read()


def start(
    stream_df: DataFrame,
    merge_fn: Callable[[DataFrame], object],
    output_dir: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Pass each micro-batch's new or updated rows to `merge_fn`, checkpointing under `output_dir`.

    With a `trigger_interval` such as "5 minutes", the query keeps running; otherwise it stops after
    processing all available input. Data staged by a merge is cleaned up when that merge ends.
    """

    def merge_batch(batch_df: DataFrame, _: int) -> None:
        with scratch_scope():
            merge_fn(batch_df)

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(merge_batch)
        .option("checkpointLocation", f"{output_dir}/checkpoint")
        .trigger(**trigger)
    )
    with _use_rocksdb_state_store(stream_df.sparkSession):
        return writer.start()


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Use the RocksDB state store for queries started in this context, unless a provider is already set."""
    if spark.conf.get(_STATE_STORE, None):
        yield
        return
    spark.conf.set(_STATE_STORE, _ROCKSDB_PROVIDER)
    try:
        yield
    finally:
        spark.conf.unset(_STATE_STORE)
