"""Helpers for running a file stream through a `foreachBatch` handler."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from hazecast.runtime import create_small_df
from hazecast.sources.files import FileSystemClient
from hazecast.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Pace:
    """Trigger settings. `every` is an interval such as "1 hour"; without it, a job stops once it has caught up."""

    every: str | None = None
    files_per_batch: int | None = None


def _get_checkpoint_path(output: Warehouse, source: str, sink: str) -> str:
    return output.path(f"checkpoints/{sink}_from_{source}")


def is_single_batch_initial_load(
    source: str, output: Warehouse, sink: str, trigger_config: Pace
) -> bool:
    """Return whether `run_foreach_batch` would start with no checkpoint or sink table and stop after one batch."""
    checkpoint_path = _get_checkpoint_path(output, source, sink)
    return trigger_config == Pace() and not (
        FileSystemClient(output.spark, checkpoint_path).exists(checkpoint_path)
        or output.table(sink).exists()
    )


def run_table_stream(
    data: Warehouse,
    source: str,
    process_batch: Callable[[DataFrame], object],
    output: Warehouse,
    sink: str,
    trigger_config: Pace,
) -> None:
    """Stream the `source` table directly into `run_foreach_batch`."""
    run_foreach_batch(
        data.stream(source, trigger_config.files_per_batch),
        source,
        process_batch,
        output,
        sink,
        trigger_config,
    )


def run_foreach_batch(
    stream_df: DataFrame,
    source: str,
    process_batch: Callable[[DataFrame], object],
    output: Warehouse,
    sink: str,
    trigger_config: Pace,
) -> None:
    """Call `process_batch` on each micro-batch of a stream over `source`, resuming from the checkpoint for `sink`.

    Data written and superseded by this run is deleted one full batch later, giving active readers time to finish.
    If no files have arrived yet, an empty batch is processed so that the output tables are created.
    """

    def process_and_clean_up(batch_df: DataFrame, _: int) -> None:
        snapshots = [
            (table, table.latest_write(), table.own_superseded())
            for table in output.opened_tables()
        ]
        process_batch(batch_df)
        for table, previous_version, superseded in snapshots:
            if superseded and table.latest_write() != previous_version:
                table.drop_own_superseded(among=superseded)

    trigger = (
        {"processingTime": trigger_config.every}
        if trigger_config.every
        else {"availableNow": True}
    )
    query = (
        stream_df.writeStream.foreachBatch(process_and_clean_up)
        .option("checkpointLocation", _get_checkpoint_path(output, source, sink))
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not output.table(sink).exists():
        process_batch(create_small_df(output.spark, [], stream_df.schema.toDDL()))
