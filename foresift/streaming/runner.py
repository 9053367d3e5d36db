"""Run a streaming query with its checkpoint stored in the output directory."""

from __future__ import annotations

from pyspark.sql.streaming import DataStreamWriter

from foresift.sources.workspace import Workspace

# Default to the on-disk RocksDB state store with changelog checkpointing. Session settings take precedence.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def run_stream(
    writer: DataStreamWriter,
    workspace: Workspace,
    name: str,
    trigger_interval: str | None = None,
) -> None:
    """Process all available data and stop, or keep running if ``trigger_interval`` (e.g. '10 seconds') is set."""
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    conf = workspace.spark.conf
    unset_keys = [key for key in STATE_SETTINGS if conf.get(key, None) is None]
    try:
        for key in unset_keys:
            conf.set(key, STATE_SETTINGS[key])
        query = (
            writer.option("checkpointLocation", workspace.path(f"progress/{name}"))
            .trigger(**trigger)
            .start()
        )
    finally:
        for key in unset_keys:
            conf.unset(key)
    try:
        query.awaitTermination()
    finally:
        query.stop()
