"""Generate a synthetic, deliberately dirty copy of the sample tables for tests.

The copy has nulls in every nullable column, duplicate rows, and skewed keys: one series, one vehicle, one case
and one customer name each account for a large share of their table. Lot IDs span the full 64-bit range.
"""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

from tallyworks.sources import raw

NON_NULL_COLUMNS = {
    raw.POLLS: {"coleta_id", "ingestion_timestamp_utc"},
    raw.CUSTOMERS: {"cliente_id"},
    raw.CASES: {"id", "cliente_id", "numero_processo", "tribunal_alias"},
    raw.REQUESTS: {"pedido_id"},
    raw.STATUS_LOG: {"processo_id", "data_consulta"},
    raw.SEARCH_RESPONSES: {
        "resposta_id",
        "tribunal_alias",
        "numero_processo",
        "http_status",
    },
}
TABLES_WITH_UNIQUE_IDS = {
    raw.POLLS,
    raw.CUSTOMERS,
    raw.CASES,
    raw.REQUESTS,
    raw.SEARCH_RESPONSES,
}
HOT_SERIES = {"sala_id": 1, "medicamento_id": 2}
HOT_KEYS = {
    raw.LEDGER: HOT_SERIES,
    raw.LOTS: HOT_SERIES,
    raw.FLOWS: HOT_SERIES,
    raw.STATUS_LOG: {"processo_id": 1},
    raw.REQUESTS: {"nome_cliente": " Cliente Frequente\t"},
}


def _overwrite_column(
    table: pa.Table, column_name: str, mask: np.ndarray, value: object
) -> pa.Table:
    column = pc.if_else(
        pa.array(mask), pa.scalar(value, table[column_name].type), table[column_name]
    )
    return table.set_column(table.column_names.index(column_name), column_name, column)


def _with_edge_case_ids(table: pa.Table, table_name: str) -> pa.Table:
    if table_name == raw.POLLS:
        bodies = pc.replace_substring_regex(
            table["corpo"], r'"p": ?"\d*[0-2]"', '"p": "00000"'
        )
        return table.set_column(table.column_names.index("corpo"), "corpo", bodies)
    if "lote_id" in table.column_names:
        hashed_ids = pc.multiply(table["lote_id"], 0x2545F4914F6CDD1D)
        return table.set_column(
            table.column_names.index("lote_id"), "lote_id", hashed_ids
        )
    return table


def write_dirty_copy(source_dir: str, target_dir: Path) -> str:
    rng = np.random.default_rng(7)
    for table_name in raw.SCHEMAS:
        table = _with_edge_case_ids(
            pq.read_table(f"{source_dir}/{table_name}.parquet"), table_name
        )
        if table_name not in TABLES_WITH_UNIQUE_IDS:
            table = pa.concat_tables(
                [table, table.filter(rng.random(len(table)) < 0.1)]
            )
        hot_key_mask = rng.random(len(table)) < 1 / 3
        for column, value in HOT_KEYS.get(table_name, {}).items():
            table = _overwrite_column(table, column, hot_key_mask, value)
        for column in table.column_names:
            if column not in NON_NULL_COLUMNS.get(table_name, ()):
                table = _overwrite_column(
                    table, column, rng.random(len(table)) < 0.02, None
                )
        shuffled = table.take(rng.permutation(len(table)))
        pq.write_table(
            shuffled,
            target_dir / f"{table_name}.parquet",
            row_group_size=len(table) // 4 + 1,
        )
    return str(target_dir)
