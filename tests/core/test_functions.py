import json
import random
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql.functions import array, coalesce, struct, transform, when

from tallyworks.functions import dates, numbers, text
from tallyworks.functions.json import (
    has_field,
    is_object,
    array_length,
    parse_object,
    parse_strict,
    scalar_text,
)
from tests.support import evaluate_expression, utc_datetime


def assert_evaluates_to(spark, expression, input_types, expected: dict):
    assert (
        dict(
            zip(
                expected, evaluate_expression(spark, expression, input_types, *expected)
            )
        )
        == expected
    )


def test_parse_instant_requires_date_and_time_and_defaults_to_utc(spark):
    assert_evaluates_to(
        spark,
        dates.parse_instant,
        "string",
        {
            "2026-07-10T22:30:00-03:00": utc_datetime(2026, 7, 11, 1, 30),
            "2026-07-10T22:30:00.25+0130": utc_datetime(2026, 7, 10, 21, 0, 0, 250_000),
            "2026-07-10T22:30:00.123456789Z": utc_datetime(
                2026, 7, 10, 22, 30, 0, 123_456
            ),
            "2026-07-10T22:30:05": utc_datetime(2026, 7, 10, 22, 30, 5),
            "2026-07-10T22:30": utc_datetime(2026, 7, 10, 22, 30),
            "2026-07-10T22:30-03": utc_datetime(2026, 7, 11, 1, 30),
            **dict.fromkeys(
                [
                    "2026-07-10",
                    "12:00",
                    "2026-02-30T10:00:00Z",
                    "2026-07-10T25:00:00Z",
                    "now",
                    "",
                    None,
                ]
            ),
        },
    )


def test_timestamps_are_formatted_and_truncated_in_utc(spark):
    timestamps = [
        utc_datetime(2026, 7, 11, 1, 30, 5, 120),
        utc_datetime(2018, 11, 4, 0, 0),
        utc_datetime(1969, 12, 31, 23, 59, 59, 500_000),
    ]
    expected_strings = [ts.isoformat(timespec="microseconds") for ts in timestamps]
    expected_hours = [
        ts.replace(minute=0, second=0, microsecond=0) for ts in timestamps
    ]
    assert (
        evaluate_expression(spark, dates.format_instant, "timestamp", *timestamps)
        == expected_strings
    )
    assert evaluate_expression(spark, dates.utc_day, "timestamp", *timestamps) == [
        ts.date() for ts in timestamps
    ]
    assert (
        evaluate_expression(spark, dates.utc_hour, "timestamp", *timestamps)
        == expected_hours
    )


def test_sunday_after_new_year_starts_calendar_week_but_keeps_previous_iso_year(spark):
    def evaluate_attributes(attributes_fn):
        def as_struct(day):
            return struct(
                *[value.alias(name) for name, value in attributes_fn(day).items()]
            )

        return evaluate_expression(spark, as_struct, "date", date(2027, 1, 3))[0]

    assert evaluate_attributes(dates.iso_year_week) == {
        "ano": 2026,
        "semana_numero": 53,
    }
    assert evaluate_attributes(dates.seasonal_features) == {
        "dia_semana": 0,
        "mes": 1,
        "trimestre": 1,
        "ano": 2027,
    }
    assert list(evaluate_attributes(dates.calendar_attributes).values()) == [
        *(2027, 1, 1, "January  ", 53),
        *(date(2027, 1, 3), date(2027, 1, 9)),
    ]


def test_weeks_after_includes_end_date(spark):
    monday = date(2026, 1, 5)
    assert_evaluates_to(
        spark,
        dates.weeks_after,
        "date date",
        {
            (monday, date(2025, 1, 1)): None,
            (monday, date(2026, 1, 11)): None,
            (monday, date(2026, 1, 19)): [date(2026, 1, 12), date(2026, 1, 19)],
        },
    )


def test_parse_integer_accepts_zero_fractional_part(spark):
    valid = {
        "12": 12,
        "12.0": 12,
        "-007": -7,
        "1.0E10": 10**10,
        f"{2**63 - 1}.0": 2**63 - 1,
    }
    invalid = dict.fromkeys(
        ["12.5", "12,0", "n/d", "NaN", "true", "1e400", str(2**63), "", None]
    )
    assert_evaluates_to(spark, numbers.parse_integer, "string", valid | invalid)


def test_parse_finite_accepts_only_finite_decimal_notation(spark):
    valid = {"-23.5": -23.5, "7": 7.0, "1e-2": 0.01, ".5": 0.5}
    invalid = dict.fromkeys(
        ["NaN", "Infinity", "-inf", "1e999", "-46,6", "5d", "0x1p3", "", None]
    )
    assert_evaluates_to(spark, numbers.parse_finite, "string", valid | invalid)


def test_rounded_ratio_matches_exact_decimal_arithmetic(spark):
    rng = random.Random(3)
    pairs = [
        (rng.randint(-999, 999), rng.choice([-40, -20, -3, 4, 7, 20, 200]))
        for _ in range(300)
    ]
    pairs += [(21 * 10**16 - 1, 4 * 10**16), (21 * 10**16, 4 * 10**16)]
    expected = {
        (n, d): (Decimal(n) / d).quantize(Decimal("0.1"), ROUND_HALF_UP)
        for n, d in pairs
    }
    expected |= dict.fromkeys([(1, 0), (None, 1), (1, None), (10**9, 1)])
    assert_evaluates_to(
        spark,
        lambda n, d: numbers.rounded_ratio(n, d, 10, 1),
        "bigint bigint",
        expected,
    )


def test_two_places_rounds_half_to_even(spark):
    assert_evaluates_to(
        spark,
        numbers.two_places,
        "double",
        {0.125: Decimal("0.12"), 107 / 40: Decimal("2.68"), 1e9: None},
    )


def test_strips_only_leading_and_trailing_whitespace(spark):
    expected = {
        "\t Ana  Lima\u00a0\n": "Ana  Lima",
        "a\nb\n": "a\nb",
        "\u3000 ": "",
        "\u200bx": "\u200bx",
        None: None,
    }
    assert_evaluates_to(spark, text.strip_white_space, "string", expected)


def test_parse_strict_requires_exactly_one_json_value(spark):
    valid = [
        '{"l": []}',
        ' {\n"a": 1}\r\n',
        '{"a": 1, "a": 2}',
        "null",
        "false",
        "[]",
        '"x"',
        "1.5",
    ]
    # Deliberately malformed test inputs.
    malformed = [
        '{"l": []} x',
        '{"l": []}{}',
        "{}, {}",
        "{}]",
        '{"l": [',
        '{"a": "b',
        "{'l': 1}",
        '{"l": NaN}',
        "[1,]",
    ]
    malformed += ['{"a": "x\ny"}', "<html></html>", "", " ", None]
    expected = dict.fromkeys(valid, True) | dict.fromkeys(malformed, False)
    assert_evaluates_to(
        spark, lambda body: parse_strict(body).isNotNull(), "string", expected
    )


def test_json_structure_checks_never_return_null(spark):
    def check_structure(body):
        parsed = parse_strict(body)
        return array(
            is_object(parsed).cast("int"),
            has_field(parsed, "$.l").cast("int"),
            array_length(parsed, "$.l"),
        )

    expected = {
        '{"l": [1, {}, null]}': [1, 1, 3],
        '{"l": null}': [1, 1, 0],
        '{"l": "abc"}': [1, 1, 0],
        '{"L": [1], "x": {"l": [1]}}': [1, 0, 0],
        "[1]": [0, 0, 0],
        None: [0, 0, 0],
    }
    assert_evaluates_to(spark, check_structure, "string", expected)


def test_type_mismatch_does_not_affect_other_fields(spark):
    body = json.dumps(
        {"items": [5, {"n": 1}, {"n": "x"}], "item": "text", "name": "kept"}
    )
    schema = "items: array<struct<n: int>>, item: struct<n: int>, name: string"
    assert evaluate_expression(
        spark, lambda json_col: parse_object(json_col, schema), "string", body
    ) == [{"items": [None, {"n": 1}, {"n": None}], "item": None, "name": "kept"}]


def test_parse_object_matches_strict_parser_on_fuzzed_documents(spark):
    valid_json = '{"l": [{"p": "a"}, {"p": "b\\u00e3", "x": [1.5e3, true]}], "skipped": {"y": ["\\n", null, -0.1]}}'
    fragments = [
        "",
        *"{}[],:\"'\\\n 0-.",
        "null",
        "NaN",
        "{}",
        "[]",
        '"l":',
        "/**/",
        "],[",
        "}]}",
    ]
    rng = random.Random(2)
    # Generate synthetic corruption by replacing random spans with JSON fragments.
    spans = [
        (rng.randrange(len(valid_json) + 1), rng.choice([0, 0, 1, 1, 3, 10, 99]))
        for _ in range(5000)
    ]
    fuzzed_bodies = {
        valid_json[:start] + rng.choice(fragments) + valid_json[start + length :]
        for start, length in spans
    }

    def parse_with_python(body):
        try:
            document = json.loads(body, parse_constant=int)
        except ValueError:
            return None
        if not isinstance(document, dict):
            return None
        items = document["l"] if isinstance(document.get("l"), list) else []
        p_values = [item.get("p") if isinstance(item, dict) else None for item in items]
        return [
            str(value) if isinstance(value, str | int) else None for value in p_values
        ]

    def parse_with_spark(body):
        document = parse_object(body, "l: array<struct<p: variant>>")
        p_values = transform(document["l"], lambda item: scalar_text(item["p"]))
        return when(document.isNotNull(), coalesce(p_values, array()))

    assert_evaluates_to(
        spark,
        parse_with_spark,
        "string",
        {body: parse_with_python(body) for body in fuzzed_bodies},
    )
