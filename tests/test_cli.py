from datetime import date

import pytest

from tallyworks.cli import main, discover_queries
from tallyworks.definitions import load_definition
from tallyworks.plans.cases import CaseBook
from tallyworks.plans.fleet import FleetLake
from tallyworks.sources.raw import CUSTOMERS, LOTS, PRODUCTS, ROOMS
from tests.support import assert_matches_sql, run_sql, values


def run(command: str, **options: object) -> None:
    main(
        [
            *command.split(),
            *[f"--{name.replace('_', '-')}={value}" for name, value in options.items()],
        ]
    )


def test_fleet_refresh_and_rebuild_produce_same_results(spark, tiny_data, tmp_path):
    lake = FleetLake(spark, f"{tmp_path}/fleet")
    jobs = [
        ("refresh-fleet", {"polls": f"{tiny_data}/coletas_posicao.parquet"}),
        ("rebuild-fleet", {"days": "2026-07-05"}),
        ("rebuild-fleet", {}),
        ("refresh-fleet", {}),
    ]
    for command, options in jobs:
        run(command, store=tmp_path, **options)
        assert_matches_sql(
            lake.intervals.read(), tiny_data, load_definition("update_intervals")
        )
        assert_matches_sql(
            lake.active_vehicles(), tiny_data, load_definition("active_vehicles")
        )


def test_run_cases_writes_full_registry(spark, tiny_data, tmp_path):
    run("run-cases", raw=tiny_data, store=tmp_path, date="2026-07-06")
    expected = run_sql(tiny_data, load_definition("registered_cases"))[
        "numero_processo"
    ].to_pylist()
    assert values(
        CaseBook(spark, f"{tmp_path}/cases").registry.read(), "numero_processo"
    ) == sorted(expected)


def test_runs_query_by_name(spark, tiny_data, tmp_path):
    run("query abc_curve", raw=tiny_data, output=tmp_path / "result")
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "result")),
        tiny_data,
        load_definition("abc_curve"),
    )
    with pytest.raises(SystemExit):
        run("query no_such_query", raw=tiny_data)


def test_help_lists_every_query_with_its_docstring(capsys):
    with pytest.raises(SystemExit):
        run("query --help")
    help_text = capsys.readouterr().out
    assert all(
        name in help_text and query_fn.__doc__ in help_text
        for name, query_fn in discover_queries().items()
    )
