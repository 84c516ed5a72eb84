"""Tests for benchmark decontamination. The benchmark questions in this module are synthetic."""

import re

from tallyworks.llm import queries
from tallyworks.llm.decontamination import (
    build_contamination_report,
    drop_contaminated,
    find_benchmark_matches,
    with_templates,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    replace_words,
    sort_rows,
    generate_text,
    read_table_rows,
)
from tests.support import get_executed_plan, make_df, values

QUESTION_TEMPLATE = "{0} buys {3} {5} of rice and gives {1} {4} {5} of it. How many more does {2} keep than {1} gets from {0}?"
SAMPLE_QUESTION = QUESTION_TEMPLATE.format("Ann", "Bruno", "Ann", 12, 5, "kg")


def make_benchmark_df(spark, *items):
    return make_df(
        spark,
        "item_id bigint, text string",
        *[{"item_id": item_id, "text": text} for item_id, text in items],
    )


def make_doc_with_passage(seed: int, passage: str) -> tuple[int, str]:
    return seed, f"{generate_text(seed, 30)} {passage} {generate_text(-seed - 1, 30)}"


def test_numbers_names_and_units_become_typed_placeholders(spark):
    text_df = make_df(
        spark,
        "text string",
        {"text": "If Émile runs 1,200.5m in three hours, I'm sure his HOURS fly."},
    )
    assert values(with_templates(text_df), "template") == [
        "if <name> runs <number> <unit> in <number> <unit> i m sure <pronoun> <unit> fly".split()
    ]


def test_question_matches_when_parameters_are_substituted_consistently(spark):
    passages = [
        SAMPLE_QUESTION,
        QUESTION_TEMPLATE.format("Zoe", "Kim", "Zoe", "3.5", "two", "pounds"),
        QUESTION_TEMPLATE.format("Zoe", "Kim", "Lee", 40, 8, "lb"),
        QUESTION_TEMPLATE.format("Zoe", "Zoe", "Zoe", 40, 8, "lb"),
        SAMPLE_QUESTION.upper(),
        re.sub(r"\W+", "\n", SAMPLE_QUESTION.lower()),
        "Ann buys 12 kg of rice and gives",
    ]
    docs_df = documents(
        spark, [make_doc_with_passage(*row) for row in enumerate(passages)]
    )
    matches_df = find_benchmark_matches(
        docs_df, make_benchmark_df(spark, (7, SAMPLE_QUESTION))
    )
    assert values(
        matches_df,
        "doc_id",
        "item_id",
        "first_token",
        "matched_tokens",
        "changed_slots",
    ) == [
        (0, 7, 30, 24, 0),
        (1, 7, 30, 24, 5),
        (4, 7, 30, 24, 0),
        (5, 7, 30, 24, 0),
    ]


def test_question_matches_when_pronouns_and_units_are_substituted(spark):
    template = "{0} rides {1} bike {3} {4} before {2} rests. After {5} rests, how many {4} has {2} ridden?"
    item_text = template.format("Ann", "her", "she", 4, "miles", 3)
    docs_df = documents(
        spark,
        [make_doc_with_passage(1, template.format("Tom", "his", "he", 9, "km", "six"))],
    )
    # The first of the 18 tokens is unmatched: its only window has too few non-placeholder words to count.
    assert values(
        find_benchmark_matches(docs_df, make_benchmark_df(spark, (7, item_text))),
        "doc_id",
        "matched_tokens",
    ) == [(1, 17)]


def test_matching_of_partial_edited_and_short_items(spark):
    item_text = generate_text(100, 50)
    words = item_text.split()
    passages = [
        " ".join(words[20:33]),
        " ".join(words[20:32]),
        replace_words(item_text, 9, 19, 29, 39),
    ]
    passages += [
        " ".join(words[:9] + words[40:]),
        "name the largest moon",
        "yes",
        "1 2 3 4 5 6 7 8 9 10 11 12 13 14",
    ]
    benchmark_df = make_benchmark_df(
        spark,
        *enumerate(
            [
                item_text,
                "Name the largest moon.",
                "Yes",
                "9 8 7 6 5 4 3 2 1 0 11 12 15 16",
            ],
            1,
        ),
    )
    report_df = build_contamination_report(
        documents(spark, [make_doc_with_passage(*row) for row in enumerate(passages)]),
        benchmark_df,
    )
    assert [item_ids for _, item_ids in values(report_df, "doc_id", "item_ids")] == [
        [1],
        [],
        [1],
        [1],
        [2],
        [],
        [],
    ]


def test_handles_edge_case_documents_and_benchmark_items(spark):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    leaked_passages = [
        generate_text(9006, 20),
        generate_text(9107, 20),
        generate_text(9008, 20),
        " ".join(generate_text(9010, 40_000).split()[-15:]),
    ]
    benchmark_df = make_benchmark_df(
        spark,
        (1, None),
        (2, ""),
        (3, leaked_passages[0]),
        *zip([3, None, 0, 1], leaked_passages),
    )
    expected_flags = [
        any(passage in (text or "") for passage in leaked_passages)
        for _, text in EDGE_CASE_ROWS
    ]
    report_df = build_contamination_report(docs_df, benchmark_df)
    assert values(report_df, "doc_id", "contaminated") == sort_rows(
        [(row[0], flag) for row, flag in zip(EDGE_CASE_ROWS, expected_flags)]
    )
    clean_rows = [row for row, flag in zip(EDGE_CASE_ROWS, expected_flags) if not flag]
    assert values(drop_contaminated(docs_df, benchmark_df)) == values(
        documents(spark, clean_rows)
    )
    assert drop_contaminated(docs_df, make_benchmark_df(spark)).count() == len(
        EDGE_CASE_ROWS
    )
    assert values(build_contamination_report(documents(spark, []), benchmark_df)) == []


def test_query_flags_exactly_the_contaminated_documents_without_python_udfs(
    spark, sample_data
):
    def normalize(text: str) -> str:
        return re.sub(r"[\W_]+", " ", f" {text.lower()} ")

    items = [
        (item_id, normalize(text))
        for item_id, text in read_table_rows(
            sample_data, "benchmark", "item_id", "text"
        )
    ]
    docs = [
        (doc_id, normalize(text))
        for doc_id, text in read_table_rows(sample_data, "documents", "doc_id", "text")
    ]
    report_df = queries.template_decontamination(spark, sample_data)
    assert values(report_df, "doc_id", "item_ids") == [
        (doc_id, [item_id for item_id, item_text in items if item_text in text])
        for doc_id, text in docs
    ]
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(report_df))
