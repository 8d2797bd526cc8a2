"""Base class and state store settings for streaming jobs.

Invoices can arrive days to months late and must still be processed, so no job sets a watermark.
Results are independent of batch boundaries, arrival order and restarts. The trade-off is that
state is never evicted, so it is stored in RocksDB and does not have to fit in executor memory.
"""

from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillroll.session import temporary_settings

STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamingJob:
    """Base class for jobs that store their checkpoint and tables in `folder` and resume from them.

    With a trigger `interval` such as "1 minute", the job runs until stopped. Without one, it processes
    the available data in micro-batches and terminates. `state_partitions` defaults to the session's
    shuffle partition count and cannot change after the first start, so leave room for growth.
    """

    spark: SparkSession
    folder: str
    interval: str | None = None
    state_partitions: int | None = None

    def _start(self, writer: DataStreamWriter) -> StreamingQuery:
        """Start the query, applying any `STATE_STORE_SETTINGS` not already set on the session."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        settings = {
            name: STATE_STORE_SETTINGS[name]
            for name in STATE_STORE_SETTINGS.keys() - self.spark.conf.getAll.keys()
        }
        if self.state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(self.state_partitions)
        # A query copies the session's settings at startup, so they can be restored afterwards.
        with temporary_settings(self.spark, settings):
            return (
                writer.option("checkpointLocation", f"{self.folder}/checkpoint")
                .trigger(**trigger)
                .start()
            )
