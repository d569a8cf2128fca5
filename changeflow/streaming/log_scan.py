"""Running statistics on the messages consumed from each partition of the message log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from changeflow.schemas import LONG, TIMESTAMP, struct_of
from changeflow.sources.partitioned import PartitionedTable, Partitioning
from changeflow.streaming.job import StreamJob

_PARTITION_TOTALS_SCHEMA = struct_of(
    {
        "partition_no": LONG,
        "first_offset": LONG,
        "last_offset": LONG,
        "messages": LONG,
        "missing_offsets": LONG,
        "null_values": LONG,
        "value_bytes": LONG,
        "last_broker_time": TIMESTAMP,
    }
)


class LogScan(StreamJob):
    """Tracks each partition's offset range, offset gaps and message volume in ``totals``."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(folder)
        single_partition = Partitioning.whole()
        self.totals = PartitionedTable(
            spark, f"{folder}/totals", _PARTITION_TOTALS_SCHEMA, single_partition
        )

    def read(self) -> DataFrame:
        """Return the totals as of the latest batch."""
        return self.totals.read()

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        first_offset = F.min("offset_no")
        last_offset = F.max("offset_no")
        message_count = F.count("*")
        totals_df = stream_df.groupBy("partition_no").agg(
            first_offset.alias("first_offset"),
            last_offset.alias("last_offset"),
            message_count.alias("messages"),
            F.try_subtract(last_offset - (message_count - 1), first_offset).alias(
                "missing_offsets"
            ),
            F.count_if(F.col("value").isNull()).alias("null_values"),
            F.zeroifnull(F.sum(F.octet_length("value"))).alias("value_bytes"),
            F.max("broker_time").alias("last_broker_time"),
        )
        writer = self._writer(totals_df, every).outputMode("complete")
        return writer.foreachBatch(
            lambda batch_df, _: self.totals.write(batch_df)
        ).start()
