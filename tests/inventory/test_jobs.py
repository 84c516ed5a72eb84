import re
from collections import Counter
from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, lit, raise_error, xxhash64

from tallyworks.definitions import load_definition
from tallyworks.forecast.boosting import BoostingParams
from tallyworks.forecast.settings import ForecastSettings
from tallyworks.plans.ledger import LedgerStore
from tallyworks.plans.stock_run import StockRun
from tallyworks.plans.warehouse import Warehouse
from tallyworks.sources.inbox import Inbox
from tallyworks.sources.raw import (
    FLOWS,
    LEDGER,
    LIMITS,
    LOTS,
    PRODUCTS,
    ROOMS,
    RawTables,
)
from tallyworks.streaming.files import raw_table_source, run_available_now
from tallyworks.streaming.ledger import get_series_state_table, stream_series_state
from tests.support import (
    assert_matches_sql,
    get_executed_plan,
    make_df,
    capture_physical_plans,
    settings,
    values,
)

TODAY = date(2026, 7, 6)
JUNE = datetime(2026, 6, 1)
JULY = datetime(2026, 7, 6)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path))


def test_room_upsert_preserves_surrogate_keys_and_empty_load_is_noop(spark, warehouse):
    warehouse.upsert_rooms(
        make_df(spark, ROOMS, {"sala_id": 5, "nome": "old"}, {"sala_id": 6}), JUNE
    )
    initial_keys = dict(values(warehouse.rooms.read(), "sala_id", "sala_key"))
    warehouse.upsert_rooms(
        make_df(spark, ROOMS, {"sala_id": 5, "uf": "SP"}, {"sala_id": 1}), JULY
    )
    rows_before_empty_load = values(warehouse.rooms.read())
    warehouse.upsert_rooms(
        make_df(spark, ROOMS, {"nome": "no id"}), datetime(2026, 8, 1)
    )

    keys = dict(values(warehouse.rooms.read(), "sala_id", "sala_key"))
    assert keys.pop(1) > max(initial_keys.values()) and keys == initial_keys
    assert values(
        warehouse.rooms.read().filter("sala_id = 5"), "nome", "uf", "changedtm"
    ) == [(None, "SP", JULY)]
    assert values(warehouse.rooms.read()) == rows_before_empty_load


def test_rebuild_from_empty_source_preserves_lots_and_calendar(spark, warehouse):
    lots_df = make_df(
        spark,
        LOTS,
        {"lote_id": 1},
        {"lote_id": 2},
        {"lote_id": 2, "quantidade_inicial": 9},
    )
    assert warehouse.rebuild_lots(lots_df, JUNE) == (1, 2)
    assert (
        warehouse.rebuild_calendar(
            make_df(spark, LEDGER, {"semana_referencia": TODAY}), JUNE
        )
        == 1
    )
    warehouse.rebuild_lots(make_df(spark, LOTS, {"sala_id": 1}), JULY)
    warehouse.rebuild_calendar(make_df(spark, LEDGER, {"sala_id": 1}), JULY)

    assert values(warehouse.lots.read(), "lote_id", "createdt") == [(1, JUNE)]
    assert values(warehouse.conflicting_lots.read(), "quantidade_inicial") == [9, None]
    assert values(warehouse.calendar.read(), "tempo_key", "createdt") == [(1, JUNE)]


def test_conflicting_lots_are_quarantined_without_shuffling_full_rows(spark, warehouse):
    unique_lots_df = spark.range(50_000).select(
        xxhash64("id").alias("lote_id"), col("id").alias("sala_id")
    )
    invalid_lots_df = make_df(
        spark,
        LOTS,
        {"lote_id": 2},
        {"lote_id": 2},
        {"lote_id": 2, "quantidade_inicial": 9},
        {"sala_id": 1},
    )
    lots_df = invalid_lots_df.unionByName(unique_lots_df, allowMissingColumns=True)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}):
        plans = capture_physical_plans(
            spark, lambda: warehouse.rebuild_lots(lots_df, JUNE)
        )
    shuffle_inputs = re.findall(r"\) Exchange\nInput (.*)", "\n".join(plans))
    assert shuffle_inputs and not any(
        "sala_id" in columns for columns in shuffle_inputs
    )
    assert values(
        warehouse.conflicting_lots.read(), "lote_id", "quantidade_inicial"
    ) == [(2, 9), (2, None), (2, None)]
    assert warehouse.lots.read().count() == 50_000


def test_failed_fact_load_skips_alerts_and_rerun_completes_star_schema(
    spark, tiny_data, warehouse
):
    raw = RawTables(spark, tiny_data)
    failing_limits_df = raw[LIMITS].withColumn(
        "limite_inferior", raise_error(lit("lost")).cast("decimal(10,2)")
    )
    with pytest.raises(Exception, match="lost"):
        warehouse.refresh(
            RawTables(spark, tiny_data, **{LIMITS: failing_limits_df}), TODAY
        )
    assert (
        warehouse.rooms.exists()
        and not warehouse.weekly.exists()
        and not warehouse.alerts.exists()
    )

    report = warehouse.refresh(raw, TODAY)
    assert_matches_sql(
        warehouse.control_totals(),
        tiny_data,
        load_definition("warehouse_control_totals"),
    )
    assert +Counter(report.per_level) == Counter(
        values(warehouse.alerts.read(), "nivel_alerta")
    )
    assert (
        report.without_balance
        == warehouse.current.read().count() - warehouse.alerts.read().count()
    )
    key_columns = {
        warehouse.weekly: "fact_key",
        warehouse.current: "fact_key",
        warehouse.alerts: "alerta_key",
    }
    for table, key_column in key_columns.items():
        keys = values(table.read(), key_column)
        assert keys[0] > 0 and len(set(keys)) == len(keys)
        assert set(values(table.read(), "createdtm")) == {JULY}

    warehouse.lots.replace(warehouse.lots.read().limit(0))
    fact_totals_df = warehouse.control_totals().filter("table_name LIKE 'fact%'")
    assert all(
        row_count == orphan_count > 0
        for row_count, orphan_count in values(
            fact_totals_df, "row_count", "orphan_rows"
        )
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_master_files_load_into_typed_tables(warehouse, tmp_path, line_end):
    csv_path = tmp_path / "rooms.csv"
    csv_path.write_text(
        '"sala_id","nome","regiao","cidade","uf","capacidade_m3","createdt"\n'
        '4,"Sala, Norte",,,SP,12.5,2026-06-01 00:00:00.000\n',
        newline=line_end,
    )
    assert warehouse.load_master_files({ROOMS: str(csv_path)}) == {ROOMS: 1}
    assert values(warehouse.raw_copy(ROOMS).read()) == [
        (4, "Sala, Norte", None, None, "SP", 12.5, JUNE)
    ]


def test_ledger_extension_is_idempotent_and_reports_series_without_usable_lots(
    spark, tmp_path
):
    stocked_series = {"sala_id": 1, "medicamento_id": 1}
    stalled_series = {"sala_id": 2, "medicamento_id": 1}
    last_balance = {"semana_referencia": date(2026, 6, 22), "saldo_final": 10}
    flow_row = {
        **stocked_series,
        "semana_referencia": TODAY,
        "entradas": 2_000_000_000,
        "demanda": 4,
    }
    tables = {
        FLOWS: make_df(spark, FLOWS, flow_row, flow_row),
        LOTS: make_df(
            spark,
            LOTS,
            {**stocked_series, "lote_id": 7, "data_validade": TODAY},
            {**stalled_series, "lote_id": 8},
        ),
        PRODUCTS: make_df(spark, PRODUCTS),
    }
    raw = RawTables(spark, str(tmp_path), **tables)
    store = LedgerStore(
        spark,
        str(tmp_path),
        make_df(
            spark, LEDGER, stocked_series | last_balance, stalled_series | last_balance
        ),
    )

    assert store.extend(raw, TODAY) == (2, 1)
    assert store.extend(raw, TODAY) == (0, 1)
    assert store.extend(raw, date(2026, 7, 19)) == (1, 1)
    assert values(store.rows.read().filter("sala_id = 1"), "saldo_final") == [
        10,
        10,
        4_000_000_002,
        4_000_000_002,
    ]
    assert values(store.stalled.read(), "sala_id") == [2]


def test_streamed_balances_handle_out_of_order_and_duplicate_rows(
    spark, tiny_data, tmp_path
):
    ledger_df = RawTables(spark, tiny_data)[LEDGER]
    inbox = Inbox(spark, f"{tmp_path}/inbox", f"{tmp_path}/index")
    state_table = get_series_state_table(spark, str(tmp_path / "states"))
    for batch_filter in (
        "ano = 2026 AND saldo_final % 2 = 0",
        "ano IS DISTINCT FROM 2026",
        "ano >= 2025",
    ):
        ledger_df.filter(batch_filter).write.mode("append").parquet(inbox.folder)
        inbox.register()
        run_available_now(
            stream_series_state(
                raw_table_source(inbox, LEDGER),
                state_table,
                str(tmp_path / "checkpoint"),
            )
        )
    assert_matches_sql(state_table.read(), tiny_data, load_definition("series_balance"))


def test_pipeline_preserves_bigint_quantities_and_published_keys_stay_valid_after_refresh(
    spark, tiny_data, tmp_path
):
    raw = RawTables(spark, tiny_data)
    run_date = date(2026, 8, 31)
    pipeline = StockRun(
        raw.replacing(**{FLOWS: raw[FLOWS].withColumn("entradas", lit(2 * 10**9))}),
        str(tmp_path),
    )
    pipeline.run(
        {}, ForecastSettings(run_date, settling_weeks=0, model=BoostingParams(trees=2))
    )
    assert max(values(pipeline.warehouse.alerts.read(), "saldo_atual")) > 2**32

    def resolve_natural_keys():
        fact_df = pipeline.forecasts.fact.read().select(
            "fact_key", "sala_key", "medicamento_key", "tempo_key"
        )
        for dimension_df in (
            pipeline.warehouse.rooms.read(),
            pipeline.warehouse.products.read(),
            pipeline.warehouse.calendar.read(),
        ):
            fact_df = fact_df.join(
                dimension_df.select(dimension_df.columns[:2]), dimension_df.columns[0]
            )
        return values(
            fact_df, "fact_key", "sala_id", "medicamento_id", "semana_referencia"
        )

    published_rows = values(
        pipeline.forecasts.fact.read(),
        "fact_key",
        "sala_id",
        "medicamento_id",
        "data_previsao",
    )
    assert resolve_natural_keys() == published_rows != []
    backfill_df = make_df(spark, LEDGER, {"semana_referencia": date(2001, 1, 1)})
    pipeline.warehouse.refresh(
        raw.replacing(**{LEDGER: raw[LEDGER].union(backfill_df)}), run_date
    )
    assert resolve_natural_keys() == published_rows


def test_orphan_rows_are_counted_once_and_aggregated_per_lot_before_lot_lookup(
    spark, warehouse
):
    warehouse.rooms.replace(make_df(spark, warehouse.rooms.schema, {"sala_key": 1}))
    warehouse.lots.replace(make_df(spark, warehouse.lots.schema, {"lote_key": 1}))
    keys = [(1, 1), (1, 1), (1, 2), (1, 2), (1, None), (2, 1), (2, 2)]
    rows = [
        {"sala_key": room_key, "lote_key": lot_key, "units": 2}
        for room_key, lot_key in keys
    ]
    totals_df = warehouse.control_row(
        "fact",
        make_df(spark, "sala_key bigint, lote_key bigint, units int", *rows),
        "units",
    )
    assert values(totals_df) == [("fact", 7, 14, 5)]
    assert "Join [lote_key" not in get_executed_plan(totals_df)
