"""Base class for incremental jobs with a root directory, a checkpoint and idempotent batch writes."""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint under ``root`` and resumes from them on restart.

    Spark replays the in-flight batch after a restart, so :meth:`apply` must write only to idempotent sinks.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root

    def transform(self, stream: DataFrame) -> DataFrame:
        """Transform the stream before :meth:`apply`. The default implementation returns it unchanged."""
        return stream

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch."""

    def start(
        self, stream: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with ``trigger_interval``, such as ``"5 minutes"``, or with ``availableNow`` if omitted."""
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = (
            self.transform(stream)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self.apply)
        )
        with _use_rocksdb_state_store(stream.sparkSession):
            return writer.trigger(**trigger).start(
                checkpointLocation=f"{self.root}/checkpoint"
            )

    def drain(self, stream: DataFrame) -> Self:
        """Process all data that has arrived since the last run, blocking until the query terminates."""
        self.start(stream).awaitTermination()
        return self


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Use the RocksDB state store for queries started in this context, unless a provider is already configured."""
    if spark.conf.get(_STATE_STORE_SETTING, None) is not None:
        yield
        return
    spark.conf.set(_STATE_STORE_SETTING, _ROCKSDB)
    try:
        yield
    finally:
        spark.conf.unset(_STATE_STORE_SETTING)
