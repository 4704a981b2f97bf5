"""Start streaming queries that are checkpointed under their output location."""

from __future__ import annotations

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from gridloom.storage import to_absolute_uri


def start(
    writer: DataStreamWriter, output: str, job_name: str, every: str | None
) -> StreamingQuery:
    """Start a query, resuming from its checkpoint if there is one.

    ``every`` is the trigger interval, such as ``1 minute``. Without it, the query processes all available data and stops.
    """
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return writer.option(
        "checkpointLocation", f"{to_absolute_uri(output)}/_progress/{job_name}"
    ).start()
