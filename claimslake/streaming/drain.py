"""Move every unseen landed file into bronze exactly once, then stop."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame


def drain_to_bronze(stream: DataFrame, bronze_path: str, checkpoint: str) -> None:
    """Append all files not yet taken to the bronze Parquet folder.

    Runs one ``availableNow`` trigger and blocks until it finishes.  The
    checkpoint records the files taken and the sink's commit log records
    the batches written, so a rerun adds nothing and a restart after a
    failure neither loses nor repeats a file.
    """
    query = (stream.writeStream.format("parquet").outputMode("append")
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start(bronze_path))
    query.awaitTermination()
    _raise_if_failed(query)


def drain_batches(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Hand every unseen row of ``stream`` to ``handler(batch, batch_id)``.

    Delivery is at least once: after a failure a batch may be handed over
    again under the same id, so ``handler`` must be idempotent per id.
    """
    query = (stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    _raise_if_failed(query)


def _raise_if_failed(query) -> None:
    err = query.exception()
    if err is not None:
        raise RuntimeError(f"stream {query.id} failed: {err}")
