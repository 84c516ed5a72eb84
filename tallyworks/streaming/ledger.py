"""Streaming updates to per-series state from incoming ledger rows."""

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tallyworks.inventory.ledger import merge_series_states, series_state
from tallyworks.inventory.schemas import SERIES_STATE
from tallyworks.sources.tables import StateTable, Table
from tallyworks.streaming.files import InboxSource, stream_upsert


def get_series_state_table(spark: SparkSession, path: str) -> StateTable:
    """Return the state table maintained by ``stream_series_state``."""
    return StateTable(Table(spark, path, SERIES_STATE), merge_series_states)


def stream_series_state(
    ledger_source: InboxSource, state_table: StateTable, checkpoint: str
) -> DataStreamWriter:
    """Upsert each series' first week, last week and closing balance into ``state_table``.

    A late-arriving row for an earlier week never changes the balance; a correction for the last week can.
    """
    return stream_upsert(state_table, ledger_source, checkpoint, series_state)
