import random
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql.functions import (
    call_function,
    col,
    greatest,
    length,
    levenshtein,
    lit,
    xxhash64,
)

from tallyworks.llm import fuzzy_lines, queries
from tallyworks.llm.fuzzy_lines import (
    LineSimilarity,
    drop_duplicate_lines,
    prefix_or_suffix_exceeds_edits,
    is_edit_similar,
    find_duplicate_lines,
    compute_simhashes,
)
from tallyworks.workspace import get_shared_folder
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    replace_words,
    sort_rows,
    generate_text,
    read_table_rows,
)
from tests.support import make_df, values


def test_each_simhash_bit_is_majority_vote_of_distinct_word_hashes(spark):
    line = generate_text(1, 300)
    words_df = spark.createDataFrame([(word,) for word in line.split()])
    hashes = values(words_df.select(xxhash64(xxhash64("_1"), lit(0))))
    source_bits = [
        position // 9 + position // 3 % 3 * 7 + position % 3 * 21
        for position in range(60)
    ]
    majority_bits = [
        2 * sum(value >> source_bit & 1 for (value,) in hashes) > len(hashes)
        for source_bit in source_bits
    ]
    expected_blocks = [
        sum(
            bit << i // 3 + i % 3 * 21
            for i, bit in enumerate(majority_bits[start : start + 30])
        )
        for start in (0, 30)
    ]
    lines_df = make_df(
        spark,
        "node bigint, line string",
        {"node": 1, "line": f"{line}, {line.upper()}!"},
    )
    assert values(compute_simhashes(lines_df, LineSimilarity(blocks=2))) == [
        (1, 1, expected_blocks)
    ]


def test_edit_similarity_fast_paths_match_exact_levenshtein(spark):
    rng = random.Random(0)
    texts = [
        " ".join(rng.choices(["a", "ab", "é", "abcab"], k=rng.randint(1, 9) + i // 100))
        for i in range(6000)
    ]
    pairs_df = spark.createDataFrame(
        list(zip(texts, texts[1:] + texts[-1:])), "one string, other string"
    )
    for percent in (50, 70, 80):
        max_length = greatest(length("one"), length("other"))
        expected = (
            100 * (max_length - levenshtein("one", "other")) >= percent * max_length
        )
        results = values(
            pairs_df.select(
                expected, is_edit_similar(pairs_df.one, pairs_df.other, percent)
            ).distinct()
        )
        assert results == [(False, False), (True, True)]


def test_very_long_lines_are_compared_in_full_by_segment(spark):
    words = generate_text(1, 5000).split()
    shifted_words = [
        "first",
        *words[1:1000],
        *generate_text(2, 100).split(),
        *words[1000:-1],
        "last",
    ]
    variants = [shifted_words, words[:3000] + words[:2999:-1]]
    pairs_df = spark.createDataFrame(
        [(i, " ".join(words), " ".join(variant)) for i, variant in enumerate(variants)]
    )
    assert values(
        pairs_df.select("_1", is_edit_similar(pairs_df._2, pairs_df._3, 80))
    ) == [(0, True), (1, False)]


def test_long_insertion_is_counted_once_in_very_long_line(spark):
    line = generate_text(1, 4500)
    extended_line = f"{generate_text(2, 800)} {line} last"
    pairs_df = spark.createDataFrame([(line, extended_line), (extended_line, line)])
    assert values(pairs_df.select(is_edit_similar(pairs_df._1, pairs_df._2, 80))) == [
        (True,),
        (True,),
    ]


def test_edit_similarity_is_exact_for_long_lines_without_shared_anchor(spark):
    line = generate_text(1, 700)
    # Synthetic noise: replace every twentieth character.
    noisy_line = "".join(
        "é" if position % 20 == 0 else char for position, char in enumerate(line)
    )
    pairs_df = spark.createDataFrame(
        [
            (n_words, line, f"{generate_text(2, n_words)} {noisy_line} last")
            for n_words in (110, 160)
        ]
    )
    assert values(
        pairs_df.select("_1", is_edit_similar(pairs_df._2, pairs_df._3, 80))
    ) == [(110, True), (160, False)]


def test_keeps_first_occurrence_and_does_not_treat_reordered_words_as_duplicates(spark):
    long_line = generate_text(1, 600)
    short_line = generate_text(2, 40)
    reordered_line = " ".join(random.Random(0).sample(short_line.split(), 40))
    rows = [
        (
            2,
            f"POSTED on 2021-03-04, by admin!\n{replace_words(long_line, 300)}\n\n---\n{reordered_line}",
        ),
        (
            1,
            f"{short_line}\nPosted on 1999/12/31 by Admin\n\n---\n{long_line}\n{short_line}",
        ),
        (3, short_line),
    ]
    docs_df = documents(spark, rows)
    assert values(
        find_duplicate_lines(docs_df),
        "doc_id",
        "place",
        "keeper.doc_id",
        "keeper.place",
    ) == [
        (1, 5, 1, 0),
        (2, 0, 1, 1),
        (2, 1, 1, 4),
        (3, 0, 1, 0),
    ]


def test_ignores_unicode_case_and_punctuation_but_not_accents(spark):
    lines = [
        "größer été",
        "привет мир 2",
        "οδός προς φως",
        "cafe\u0301",
        "\U00010428\U00010429",
        "é" * 300_000,
    ]
    variants = [
        "GRÖẞER, ÉTÉ!",
        "«ПРИВЕТ»—МИР",
        "ΟΔΌΣ\u00a0ΠΡΟΣ ΦΩΣ",
        "cafe",
        lines[4].upper(),
        lines[5].upper(),
    ]
    result_df = drop_duplicate_lines(
        documents(spark, [(1, "\n".join(lines)), (2, "\n".join(variants))])
    )
    assert values(result_df, "doc_id", "removed") == [(1, []), (2, [0, 1, 2, 4, 5])]


def test_removes_most_single_word_edits_and_no_unrelated_lines(spark):
    originals = [generate_text(seed, 150) for seed in range(100)]
    variants = [
        replace_words(generate_text(500, 200), i, tag=generate_text(i, 1))
        for i in range(200)
    ]
    rows = [
        (1, "\n".join(originals)),
        (2, "\n".join(replace_words(line, 70) for line in originals)),
        (3, "\n".join(variants)),
    ]
    removed_counts = dict(
        values(drop_duplicate_lines(documents(spark, rows)), "doc_id", "n_removed")
    )
    assert (
        removed_counts[1] == 0
        and removed_counts[2] >= 80
        and 195 <= removed_counts[3] <= 199
    )


def test_recall_and_precision_against_brute_force_for_typical_line_lengths(spark):
    rng, rows = random.Random(0), []
    for i in range(240):
        n_words = (10, 20, 30, 60)[i % 4]
        line = generate_text(i, n_words)
        # Synthetic noise: replace one word, replace as many words as the threshold allows, or add typos.
        typo_positions = rng.sample(range(len(line)), len(line) // 14)
        variants = (
            replace_words(line, rng.randrange(n_words)),
            replace_words(
                line,
                *rng.sample(range(n_words), n_words // 5),
                tag=generate_text(1000 + i, 1)[:5],
            ),
            "".join(
                "x" if position in typo_positions else char
                for position, char in enumerate(line)
            ),
        )
        rows += [(i, line), (240 + i, variants[i % 3])]
    docs_df = documents(spark, rows)
    pairs_df = docs_df.select("doc_id", "text").crossJoin(
        docs_df.select("doc_id", "text").toDF("earlier", "other")
    )
    max_edits = (greatest(length("text"), length("other")) / 5).cast("int")
    within_threshold = (
        call_function("levenshtein", col("text"), col("other"), max_edits) >= 0
    )
    expected_ids = set(
        values(
            pairs_df.filter((col("earlier") < col("doc_id")) & within_threshold),
            "doc_id",
        )
    )
    actual_ids = set(values(find_duplicate_lines(docs_df), "doc_id"))
    assert len(expected_ids) > 220 and actual_ids <= expected_ids
    for case in range(12):
        case_ids = {doc_id for doc_id in expected_ids if doc_id % 12 == case}
        assert len(actual_ids & case_ids) >= 0.9 * len(
            case_ids
        ), f"{len(actual_ids)} of {len(expected_ids)} found in all"


def test_edge_case_rows_are_preserved_except_for_duplicate_lines(spark):
    extra_rows = [
        (None, f"new line\n{generate_text(9009, 30)}\n"),
        (9100, "same\n" * 20_000),
    ]
    result = values(
        drop_duplicate_lines(documents(spark, EDGE_CASE_ROWS + extra_rows)),
        "doc_id",
        "text",
    )
    assert result == sort_rows(
        [(doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS]
        + [(None, "new line\n"), (9100, "same\n")]
    )


def test_numeric_lines_are_removed_only_when_exact_duplicates(spark):
    # The phone number, IP address and dates are synthetic test data.
    lines = ["+1 555 0100", "192.0.2.1", "2021-03-04", "٣ | ٤", "---", ""]
    rows = [
        (1, "\n".join([*lines, lines[0]])),
        (2, "\n".join([*lines, "2021-03-05", "2021/03/04"])),
    ]
    assert values(
        drop_duplicate_lines(documents(spark, rows)), "doc_id", "removed"
    ) == [(1, [6]), (2, [0, 1, 2, 3])]


def test_empty_input_returns_empty_result(spark):
    assert values(drop_duplicate_lines(documents(spark, []))) == []


def test_query_removes_all_exact_duplicates_and_otherwise_only_near_duplicates(
    spark, tiny_data
):
    rows_by_id = {
        row.doc_id: row for row in queries.fuzzy_line_dedup(spark, tiny_data).collect()
    }
    seen, near_duplicates = set(), []
    for doc_id, text in sorted(
        read_table_rows(tiny_data, "documents", "doc_id", "text")
    ):
        lines, removed_positions = text.split("\n"), rows_by_id[doc_id].removed
        assert rows_by_id[doc_id].text == "\n".join(
            line
            for position, line in enumerate(lines)
            if position not in removed_positions
        )
        for position, line in enumerate(lines):
            assert position in removed_positions or line not in seen
            near_duplicates += [line] * (
                position in removed_positions and line not in seen
            )
            seen.add(line)

    def get_vocabulary(line: str) -> set[str]:
        return {"".join(filter(str.isalpha, word)) for word in line.lower().split()} - {
            ""
        }

    vocab_by_line = {line: get_vocabulary(line) for line in seen}
    assert near_duplicates
    for line in near_duplicates:
        assert any(
            len(vocab_by_line[line] & vocab_by_line[other])
            >= 0.7 * len(vocab_by_line[line])
            for other in seen - {line}
        )


def test_prefix_suffix_filter_rejects_most_unrelated_pairs_and_no_similar_pairs(spark):
    rng, rows = random.Random(0), []
    for i in range(300):
        line = generate_text(i, 60)
        # Synthetic noise: roughly the maximum allowed number of edits, all at one end of the line.
        noise = generate_text(1000 + i, 60)[: len(line) // 5 + rng.randint(-8, 30)]
        n_deleted = rng.randint(0, len(line) // 4)
        noisy_line = (
            noise + line[n_deleted:] if i % 2 else line[: len(line) - n_deleted] + noise
        )
        rows += [(True, line, generate_text(2000 + i, 60)), (False, line, noisy_line)]
    pairs_df = spark.createDataFrame(
        rows, "unrelated boolean, one string, other string"
    )
    max_edits = (greatest(length("one"), length("other")) / 5).cast("int")
    within_threshold = levenshtein("one", "other") <= max_edits
    rejected = prefix_or_suffix_exceeds_edits(pairs_df.one, pairs_df.other, max_edits)
    results = values(
        pairs_df.select(
            "unrelated",
            within_threshold,
            rejected,
            is_edit_similar(pairs_df.one, pairs_df.other, 80),
        )
    )
    assert all(
        similar == within_threshold and not (within_threshold and rejected)
        for _, within_threshold, rejected, similar in results
    )
    assert sum(within_threshold for _, within_threshold, _, _ in results) > 100
    assert sum(rejected for unrelated, _, rejected, _ in results if unrelated) > 290


def test_signature_files_are_deleted_before_comparison_and_line_files_after(
    spark, monkeypatch
):
    def list_parquet_files() -> set[Path]:
        return set(Path(get_shared_folder(spark)).rglob("part-*.parquet"))

    preexisting_files = list_parquet_files()
    columns_during_comparison = set()

    def get_stored_columns() -> set[str]:
        return {
            name
            for path in list_parquet_files() - preexisting_files
            for name in pq.read_schema(path).names
        }

    def spy_is_edit_similar(*texts, percent):
        columns_during_comparison.update(get_stored_columns())
        return is_edit_similar(*texts, percent)

    monkeypatch.setattr(fuzzy_lines, "is_edit_similar", spy_is_edit_similar)
    docs_df = documents(
        spark,
        [
            (1, generate_text(1, 60)),
            (2, replace_words(generate_text(1, 60), 7)),
            (3, generate_text(1, 60)),
        ],
    )
    assert values(drop_duplicate_lines(docs_df), "doc_id", "n_removed") == [
        (1, 0),
        (2, 1),
        (3, 1),
    ]
    assert "content" in columns_during_comparison and not columns_during_comparison & {
        "bands",
        "blocks",
    }
    assert not get_stored_columns() & {"bands", "blocks", "bucket", "sketch", "content"}
    assert preexisting_files <= list_parquet_files()


def make_edited_pairs_df(spark):
    rng, rows = random.Random(0), []
    for i in range(400):
        words = generate_text(i, rng.randint(3, 120)).replace(
            "a", rng.choice("aé\U00010428")
        ).split() * (1 + (i % 10 == 0))
        edited_words = list(words)
        # Synthetic noise: insert, delete and replace words throughout the line.
        for word in generate_text(1000 + i, rng.randint(1, len(words) // 3)).split():
            position, (n_deleted, n_inserted) = rng.randrange(
                len(edited_words)
            ), rng.choice([(0, 1), (1, 0), (1, 1)])
            edited_words[position : position + n_deleted] = [word] * n_inserted
        rows.append((" ".join(words), " ".join(edited_words)))
    pairs_df = spark.createDataFrame(rows, "one string, other string")
    max_edits = (greatest(length("one"), length("other")) / 5).cast("int")
    return pairs_df.withColumns(
        {"allowed": max_edits, "distance": levenshtein("one", "other")}
    )


def test_anchored_bound_accepts_most_similar_pairs_and_never_underestimates_distance(
    spark,
):
    pairs_df = make_edited_pairs_df(spark)
    upper_bound = fuzzy_lines._anchored_distance_bound(
        pairs_df.one, pairs_df.other, pairs_df.allowed
    )
    rows = pairs_df.select("distance", upper_bound.alias("bound"), "allowed").collect()
    bounded_rows = [row for row in rows if row.bound is not None]
    n_similar = sum(row.distance <= row.allowed for row in rows)
    assert all(row.distance <= row.bound <= row.allowed for row in bounded_rows)
    assert 200 < n_similar < 380 and len(bounded_rows) >= 0.95 * n_similar


def test_edit_similarity_is_exact_for_edited_lines_on_regular_and_long_line_paths(
    spark, monkeypatch
):
    pairs_df = make_edited_pairs_df(spark)
    for length_threshold in (fuzzy_lines.ORDINARY_CHARS, 0):
        monkeypatch.setattr(fuzzy_lines, "ORDINARY_CHARS", length_threshold)
        results_df = pairs_df.select(
            pairs_df.distance <= pairs_df.allowed,
            is_edit_similar(pairs_df.one, pairs_df.other, 80),
        )
        assert set(values(results_df)) == {(False, False), (True, True)}
