"""Streaming updates to the case registry from the status log."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter

from tallyworks.cases import schemas
from tallyworks.cases.columns import PAYLOAD
from tallyworks.cases.registry import apply_latest_payloads
from tallyworks.operators.dedup import latest_per_key
from tallyworks.sources.tables import StateTable, Table
from tallyworks.streaming.files import InboxSource, stream_upsert


def get_registry_state_table(cases_df: DataFrame, path: str) -> StateTable:
    """Return the state table maintained by ``stream_refresh_cases``, seeded with ``cases_df`` marked as unfetched."""
    initial_df = cases_df.withColumns(
        {"status_fetched_at": lit(None), "refreshed": lit(False), PAYLOAD: lit(None)}
    )
    versions = Table(
        cases_df.sparkSession, path, schemas.WATCHED_REGISTRY_SCHEMA, initial_df
    )
    return StateTable(
        versions, lambda df: latest_per_key(df, ["id"], ["status_fetched_at", PAYLOAD])
    )


def stream_refresh_cases(
    status_source: InboxSource, cases_df: DataFrame, path: str, checkpoint: str
) -> DataStreamWriter:
    """Upsert each case's latest payload into the registry state table at ``path``.

    Each batch's payloads are applied to the original ``cases_df``, and the result replaces a stored row
    only if its payload is newer. A late-arriving older payload therefore has no effect, and a malformed
    latest payload restores the original details, matching a full refresh over the whole log.
    """
    registry = get_registry_state_table(cases_df, path)
    return stream_upsert(
        registry,
        status_source,
        checkpoint,
        lambda batch_df: apply_latest_payloads(cases_df, batch_df, "inner"),
    )
