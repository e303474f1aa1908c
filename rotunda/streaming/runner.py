"""Write streams to a store with exactly-once semantics.

Streams process all available input and then stop. Offsets and keyed state are checkpointed alongside the
output, so a rerun, whether scheduled or after a crash, resumes where it left off. No stream uses a
watermark: filings arrive up to a year late, and late rows must not be dropped. State therefore never expires,
and is stored on disk in RocksDB, where each batch looks up only its own keys.
"""

from collections.abc import Callable, Sequence
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from rotunda.sources.store import Draft, Store
from rotunda.sources.tables import stream_files

STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

_QUERY_START_LOCK = Lock()


def _run_query(
    spark: SparkSession, writer: DataStreamWriter, checkpoint_dir: str
) -> None:
    """Process all available input. A query copies the session config at startup, so the config is restored right after."""
    with _QUERY_START_LOCK:
        configured_provider = spark.conf.get(STATE_PROVIDER, None)
        spark.conf.set(STATE_PROVIDER, configured_provider or ROCKSDB)
        try:
            query = writer.trigger(availableNow=True).start(
                checkpointLocation=checkpoint_dir
            )
        finally:
            if not configured_provider:
                spark.conf.unset(STATE_PROVIDER)
    query.awaitTermination()


def run_batches(
    stream: DataFrame,
    store: Store,
    apply_batch: Callable[[Draft, DataFrame], None],
    output_mode: str = "append",
) -> None:
    """Apply each micro-batch to the store using ``apply_batch``, which must consume the entire batch.

    A batch's writes and its ID are committed atomically. After a crash Spark replays the last batch,
    which is skipped if it was already committed. If no input has ever arrived, one empty batch
    is applied to create the tables.
    """

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= store.facts.get("batch", -1):
            # Stateful operators only save their state if the batch is consumed.
            batch.write.format("noop").mode("append").save()
            return
        with store.commit() as draft:
            apply_batch(draft, batch)
            draft.facts["batch"] = batch_id

    _run_query(
        store.spark,
        stream.writeStream.outputMode(output_mode).foreachBatch(commit_batch),
        f"{store.folder}/_stream",
    )
    if not store.version:
        with store.commit() as draft:
            apply_batch(draft, store.spark.createDataFrame([], stream.schema))


def run_to_files(
    stream: DataFrame, sink_dir: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Append a stream to ``<sink_dir>/rows`` with Spark's exactly-once file sink and read the output back."""
    writer = (
        stream.writeStream.format("parquet")
        .partitionBy(*partition_by)
        .option("path", f"{sink_dir}/rows")
    )
    _run_query(stream.sparkSession, writer, f"{sink_dir}/_stream")
    return stream.sparkSession.read.schema(stream.schema).parquet(f"{sink_dir}/rows")


def reduce_batches(
    stream: DataFrame, reduce_batch: Callable[[DataFrame], DataFrame], staging_dir: str
) -> DataFrame:
    """Apply ``reduce_batch`` to each micro-batch and stream the results via ``staging_dir``, with at-least-once delivery.

    This needs a separate query because Spark cannot reduce a batch by key within one query without keeping state.
    """
    writer = stream.writeStream.foreachBatch(
        lambda batch, _: reduce_batch(batch).write.parquet(
            f"{staging_dir}/rows", "append"
        )
    )
    _run_query(stream.sparkSession, writer, f"{staging_dir}/_stream")
    return stream_files(stream.sparkSession, f"{staging_dir}/rows", stream.schema)
