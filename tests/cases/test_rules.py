from datetime import date

from tallyworks.cases import dockets, numbers, payloads, registry, reports
from tallyworks.sources.raw import CASES, STATUS_LOG
from tests.cases.records import case, june_datetime, make_case_number, status
from tests.support import evaluate_expression, make_df, values


def test_decode_court_uses_branch_and_region_codes(spark):
    known_courts = {
        "801": "tjac",
        "807": "tjdft",
        "826": "tjsp",
        "827": "tjto",
        "406": "trf6",
        "524": "trt24",
        "399": "stj",
    }
    expected = known_courts | dict.fromkeys(["800", "828", "400", "407", "525", "601"])
    courts = evaluate_expression(
        spark,
        numbers.decode_court,
        "string",
        *[make_case_number(1, code) for code in expected],
    )
    assert courts == list(expected.values())


def test_case_number_requires_exactly_twenty_ascii_digits(spark):
    raw_numbers = [
        " 0000001-00.2026.8.26.0001 ",
        make_case_number(1)[1:],
        make_case_number(1) + "0",
        "٣" + make_case_number(1)[1:],
        "",
        None,
    ]
    assert evaluate_expression(
        spark, numbers.normalize_case_number, "string", *raw_numbers
    ) == [make_case_number(1), *[None] * 5]


def test_filing_date_requires_valid_yyyymmdd_prefix(spark):
    raw_dates = [
        "20240229101500",
        "20240229",
        "20240230000000",
        "2024-02-29",
        "2024",
        "00000101",
        "",
        None,
    ]
    assert (
        evaluate_expression(spark, payloads.parse_filing_date, "string", *raw_dates)
        == [date(2024, 2, 29)] * 2 + [None] * 6
    )


def test_malformed_field_does_not_affect_other_fields(spark):
    # Deliberately malformed test payload.
    payload = {
        "Grau": "ignored",
        "nivelSigilo": 2**40,
        "classe": "not an object",
        "sistema": None,
        "orgaoJulgador": {
            "codigo": "0042",
            "nome": 'Vara "1ª"',
            "codigoMunicipioIBGE": "n/d",
        },
        "assuntos": [7, {"codigo": 1}],
        "tribunal": "TJSP",
    }
    unparseable_rows = [
        status(1, june_datetime(1), text)
        for text in ("[]", "null", "", '{"grau": "G1"', None)
    ]
    log_df = make_df(
        spark, STATUS_LOG, status(1, june_datetime(1), payload), *unparseable_rows
    )
    [details] = (
        payloads.extract_case_fields(log_df)
        .filter("readable")
        .select(*payloads.DETAIL_COLUMNS)
        .collect()
    )
    assert {
        name: value for name, value in details.asDict().items() if value is not None
    } == {
        "tribunal": "TJSP",
        "orgao_julgador_nome": 'Vara "1ª"',
        "orgao_julgador_codigo": 42,
    }


def test_refresh_considers_only_latest_payload_even_if_unparseable(spark):
    cases_df = make_df(
        spark, CASES, *[case(case_id, grau="stored") for case_id in range(1, 6)]
    )
    log_df = make_df(
        spark,
        STATUS_LOG,
        *[
            status(case_id, june_datetime(1), {"grau": "G1"})
            for case_id in (1, 2, 3, 4, 99)
        ],
        status(1, june_datetime(2), "[]"),
        status(2, june_datetime(2), None),
        status(3, june_datetime(2), {}),
        status(4, june_datetime(1), {"grau": "G2"}),
    )
    assert values(
        registry.refresh_cases(cases_df, log_df, june_datetime(9)),
        "id",
        "grau",
        "ultima_atualizacao",
    ) == [
        (1, "stored", None),
        (2, "G1", june_datetime(9)),
        (3, None, june_datetime(9)),
        (4, "G2", june_datetime(9)),
        (5, "stored", None),
    ]


def test_as_of_date_includes_entire_day(spark):
    fetches = [
        status(1, june_datetime(15, 23, 59, 59, 999_999), {"grau": "G1"}),
        status(1, june_datetime(16), {"grau": "G2"}),
    ]
    snapshot_df = registry.get_cases_as_of(
        make_df(spark, CASES, case(1)),
        make_df(spark, STATUS_LOG, *fetches),
        date(2026, 6, 15),
    )
    assert values(snapshot_df, "grau") == ["G1"]


def test_latest_docket_entry_sorts_lexicographically_and_breaks_ties_by_position(spark):
    undated_entry = {"nome": "undated"}
    entries = [
        undated_entry,
        {"nome": "first", "dataHora": "9"},
        {"nome": "tied", "dataHora": "9"},
        {"dataHora": "10"},
    ]
    documents = [
        {"movimentos": entries},
        {"movimentos": [undated_entry, {"dataHora": ""}]},
        {"movimentos": []},
        "[]",
    ]
    log_df = make_df(
        spark,
        STATUS_LOG,
        *[
            status(case_id, june_datetime(1), document)
            for case_id, document in enumerate(documents)
        ],
    )
    latest_df = dockets.latest_docket_entries(
        make_df(spark, CASES, *map(case, range(5))), log_df
    )
    assert values(latest_df, "processo_id", "nome") == [
        (0, "first"),
        (1, "undated"),
        (2, None),
    ]


def test_empty_docket_sets_baseline_but_missing_docket_does_not(spark):
    later_payload = {"movimentos": [{"codigo": 5}, {"codigo": "5"}, None]}
    log_df = make_df(
        spark,
        STATUS_LOG,
        status(1, june_datetime(1), {"movimentos": []}),
        status(2, june_datetime(1), {"movimentos": None}),
        *[
            status(case_id, june_datetime(day), later_payload)
            for case_id in (1, 2)
            for day in (2, 3)
        ],
    )
    new_entries_df = dockets.new_docket_entries(
        make_df(spark, CASES, case(1), case(2)), log_df
    )
    assert values(new_entries_df, "processo_id", "codigo", "first_seen") == [
        (1, 5, june_datetime(2)),
        (1, None, june_datetime(2)),
    ]


def test_field_changes_skip_unparseable_payloads_and_include_nulls(spark):
    documents = [
        {"grau": "G1", "nivelSigilo": 0},
        "",
        {"grau": "G1", "nivelSigilo": "0"},
        {"nivelSigilo": 0},
    ]
    log_df = make_df(
        spark,
        STATUS_LOG,
        *[
            status(1, june_datetime(1, 0, minute), document)
            for minute, document in enumerate(documents)
        ],
    )
    assert values(reports.field_changes(log_df)) == [
        (1, june_datetime(1, 0, 3), "grau", june_datetime(1, 0, 2), "G1", None)
    ]


def test_case_area_uses_keyword_priority_regardless_of_position(spark):
    names = [
        "Apelação CÍVEL",
        "Apelação Civel",
        "Cível e Penal",
        "Reclamação Trabalhista",
        None,
    ]
    areas = evaluate_expression(spark, reports.classify_case_area, "string", *names)
    assert areas == ["CIVEL", "OTHER", "CRIMINAL", "TRABALHISTA", "OTHER"]
    assert evaluate_expression(
        spark,
        lambda name: reports.classify_case_area(name, [("APELA", "X")]),
        "string",
        names[0],
    ) == ["X"]


def test_field_extraction_ignores_malformed_siblings_and_returns_null_for_non_scalars(
    spark,
):
    expected = [(12.0, "12"), ("{a}", "{a}"), ([], None), ({"a": 1}, None)]
    documents = [
        {
            "grau": value,
            "classe": {"nome": value},
            "assuntos": [{"nome": value}, *malformed],
        }
        for value, _ in expected
        for malformed in ([], ["not a subject"])
    ]
    log_rows = [
        status(case_id, june_datetime(1), document)
        for case_id, document in enumerate(documents)
    ]
    details_df = payloads.extract_case_fields(make_df(spark, STATUS_LOG, *log_rows))
    actual = values(details_df, "processo_id", "grau", "classe_nome", "assunto_1_nome")
    assert [row[1:] for row in actual] == [
        (text,) * 3 for _, text in expected for _ in range(2)
    ]
