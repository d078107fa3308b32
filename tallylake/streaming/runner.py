"""Shared streaming utilities: file source, checkpointing and a change log sink."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, zeroifnull
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tallylake.operators.dedup import keep_latest
from tallylake.operators.layout import as_they_are
from tallylake.schemas import LONG, merge_schemas, make_schema
from tallylake.scratch import scratch_scope
from tallylake.sources.tables import PublishedTable, Table

BatchHandler = Callable[[DataFrame, int], None]


@dataclass(frozen=True)
class StreamRun:
    """Checkpoint location and trigger settings for a streaming query.

    Without an ``interval`` such as "5 minutes", the query processes the available data and stops.
    ``max_files`` limits the number of files per micro-batch.
    """

    checkpoint: str
    interval: str | None = None
    max_files: int | None = None

    @property
    def source_options(self) -> dict[str, str]:
        """Options for a file source. By default Spark would ignore files more than a week late."""
        rate_limit = (
            {"maxFilesPerTrigger": str(self.max_files)} if self.max_files else {}
        )
        return {"maxFileAge": "36500d", **rate_limit}

    def read(self, table: Table) -> DataFrame:
        """Read the files added to a table as a streaming DataFrame."""
        table.require_whole()
        # A stream expects partition columns last, even if it starts before any partition exists.
        fields = sorted(
            table.schema, key=lambda field: field.name in table.partition_by
        )
        reader = table.spark.readStream.schema(StructType(fields)).options(
            **self.source_options
        )
        return reader.parquet(table.path).select(table.schema.names)

    def start(
        self, df: DataFrame, on_batch: BatchHandler, mode: str = "append"
    ) -> StreamingQuery:
        """Start a query that calls ``on_batch`` for each micro-batch.

        The last batch may be replayed after a restart. Scratch tables are removed after each batch.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope():
                on_batch(batch_df, batch_id)

        return self._writer(df).outputMode(mode).foreachBatch(process_batch).start()

    def repeat(
        self, spark: SparkSession, start_query: Callable[[], StreamingQuery]
    ) -> StreamingQuery:
        """On each trigger, start an available-now query and wait for it to terminate."""
        rate_df = spark.readStream.format("rate").load()
        scheduler = StreamRun(f"{self.checkpoint}/clock", self.interval)
        return scheduler.start(rate_df, lambda *_: start_query().awaitTermination())

    def append(self, df: DataFrame, table: Table) -> StreamingQuery:
        """Append exactly once to a table with no other writers. Each batch commits atomically."""
        writer = self._writer(df.select(table.schema.names))
        return (
            writer.format("parquet").partitionBy(*table.partition_by).start(table.path)
        )

    def _writer(self, df: DataFrame) -> DataStreamWriter:
        trigger_options = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return df.writeStream.option("checkpointLocation", self.checkpoint).trigger(
            **trigger_options
        )


def get_idempotency_token(batch_df: DataFrame, batch_id: int) -> str:
    """Return a token that is unique to this query and batch, and stable across replays."""
    query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
        "sql.streaming.queryId"
    )
    return f"{query_id}-{batch_id}"


class ChangeLog:
    """A log of the rows changed by one stream, partitioned by batch ID.

    Each batch writes only its changed rows, and a replay overwrites the same partition. Every
    ``fold_every`` batches, the latest rows are compacted into a base table so that reading the
    current state does not slow down over time. Compacted partitions written by this run are
    deleted at the next compaction.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        fold_every: int = 20,
    ):
        log_schema = merge_schemas(schema, make_schema(batch_id=LONG))
        self.changes = Table(spark, f"{path}/changes", log_schema, ("batch_id",))
        self._base = PublishedTable(spark, f"{path}/base", log_schema)
        self._key, self._fold_every = key, fold_every
        self._written: set[int] = set()

    def write(self, changes_df: DataFrame, batch_id: int) -> None:
        """Write a batch's changes and compact the log when due."""
        log_df = changes_df.withColumn("batch_id", lit(batch_id))
        self.changes.overwrite_partitions(log_df, as_they_are)
        self._written.add(batch_id)
        if (batch_id + 1) % self._fold_every == 0:
            self._base.replace(self._newest(), as_they_are)
            for expired_id in [
                written_id
                for written_id in self._written
                if written_id <= batch_id - self._fold_every
            ]:
                (self.changes.folder / f"batch_id={expired_id}").discard()
                self._written.remove(expired_id)

    def current(self) -> DataFrame:
        """Return the latest row for each key."""
        return self._newest().drop("batch_id")

    def _newest(self) -> DataFrame:
        log_df = self.changes.read()
        if self._base.exists():
            base_df = self._base.read()
            first_uncompacted_id = base_df.agg(
                zeroifnull(F.max("batch_id") + 1)
            ).first()[0]
            log_df = base_df.union(
                log_df.filter(col("batch_id") >= first_uncompacted_id)
            )
        return keep_latest(log_df, self._key, ["batch_id"])
