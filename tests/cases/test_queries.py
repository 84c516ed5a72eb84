import pytest

from tallyworks.cases import queries
from tallyworks.definitions import load_definition
from tallyworks.sources.raw import CASES, CUSTOMERS, RawTables
from tests.support import assert_matches_sql, values

QUERY_REFERENCES = {
    queries.case_area: "case_areas",
    queries.case_field_changes: "field_changes",
    queries.case_kpis: "case_kpis",
    queries.case_payload_fields: "payload_fields",
    queries.cases_as_of: "past_registry",
    queries.cases_daily_run: "daily_run",
    queries.decode_case_numbers: "decoded_requests",
    queries.docket_table: "docket_entries",
    queries.latest_docket_entry: "latest_docket_entries",
    queries.new_docket_entries: "new_docket_entries",
    queries.refresh_cases: "refreshed_registry",
    queries.rejected_case_requests: "rejected_requests",
    queries.unreadable_case_payloads: "unreadable_payloads",
}


@pytest.mark.parametrize("query", QUERY_REFERENCES)
def test_query_matches_sql_definition(spark, data_dir, query):
    assert_matches_sql(
        query(spark, data_dir), data_dir, load_definition(QUERY_REFERENCES[query])
    )


def test_get_or_create_clients_reuses_existing_ids_and_assigns_unique_higher_ids(
    spark, data_dir
):
    clients_df = queries.get_or_create_clients(spark, data_dir)
    assert_matches_sql(
        clients_df,
        data_dir,
        load_definition("request_customers"),
        ignore=["cliente_id"],
    )

    max_existing_id = max(values(RawTables(spark, data_dir)[CUSTOMERS], "cliente_id"))
    clients = set(values(clients_df, "nome", "known_cliente_id", "cliente_id"))
    assert (
        len(clients)
        == len({name for name, _, _ in clients})
        == len({assigned_id for _, _, assigned_id in clients})
    )
    assert all(
        assigned_id > max_existing_id if known_id is None else assigned_id == known_id
        for _, known_id, assigned_id in clients
    )


def test_register_cases_preserves_existing_cases_and_assigns_unique_higher_ids(
    spark, data_dir
):
    registry_df = queries.register_cases(spark, data_dir)
    assert_matches_sql(
        registry_df,
        data_dir,
        load_definition("registered_cases"),
        ignore=["id", "cliente_id"],
    )

    existing_cases = values(
        RawTables(spark, data_dir)[CASES], "id", "cliente_id", "numero_processo"
    )
    assert (
        values(
            registry_df.filter("pedido_id IS NULL"),
            "id",
            "cliente_id",
            "numero_processo",
        )
        == existing_cases
    )
    new_ids = values(registry_df.filter("pedido_id IS NOT NULL"), "id")
    assert new_ids[0] > existing_cases[-1][0] and len(set(new_ids)) == len(new_ids)


def test_status_lookups_use_latest_recorded_response(spark, data_dir):
    lookups_df = queries.collect_case_statuses(spark, data_dir)
    assert_matches_sql(
        lookups_df,
        data_dir,
        load_definition("status_lookups"),
        ignore=["payload_bruto"],
    )
    assert lookups_df.filter("(outcome = 'hit') = (payload_bruto IS NULL)").isEmpty()
