"""Run Structured Streaming jobs that write to a warehouse."""

from collections.abc import Callable
from concurrent.futures import Future
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from starloom.jobs.quarantine import unplaceable_rows
from starloom.jobs.warehouse import Warehouse
from starloom.sources.schemas import CHANGED_AT
from starloom.storage.scratch import scratch_scope
from starloom.storage.table import Table


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch. After a failure, Spark replays it with the same batch ID (``number``).

    Batch IDs restart for each new checkpoint, so ``query_id`` identifies the checkpoint.
    """

    warehouse: Warehouse
    job_name: str
    query_id: str
    number: int
    rows: DataFrame

    def append_once(self, table: Table, rows: DataFrame) -> None:
        """Append rows idempotently, skipping the write if this batch is already committed."""
        if table.marks().get(self.query_id, -1) < self.number:
            table.append(rows, {self.query_id: self.number})

    def set_aside_unplaceable(
        self, source_table: str, key: str, changed_at: str = CHANGED_AT
    ) -> None:
        """Write rows with a missing key or change timestamp to the job's quarantine table."""
        quarantine = self.warehouse.quarantine(self.job_name, source_table)
        self.append_once(quarantine, unplaceable_rows(self.rows, key, changed_at))


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame and its micro-batch handler, ``apply``, which must be idempotent.

    Progress is checkpointed in the warehouse under ``name``, so a recreated job resumes where it
    stopped.
    """

    warehouse: Warehouse
    name: str
    rows: DataFrame
    apply: Callable[[MicroBatch], None]
    output_mode: str = "append"

    def start(self, trigger_interval: str | None = None) -> StreamingQuery:
        """Start the query with a ``trigger_interval`` such as ``"1 minute"``.

        Without an interval, the query processes the available data and stops.
        """
        query_id: Future[str] = Future()

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope():
                self.apply(
                    MicroBatch(
                        self.warehouse, self.name, query_id.result(), batch_id, batch_df
                    )
                )

        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        query = (
            self.rows.writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.warehouse.root}/streams/{self.name}")
            .foreachBatch(process_batch)
            .trigger(**trigger)
            .start()
        )
        query_id.set_result(query.id)
        return query

    def drain(self) -> None:
        """Process all available data, then stop."""
        self.start().awaitTermination()
