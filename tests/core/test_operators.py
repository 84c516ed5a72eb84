import random
from datetime import datetime
from itertools import accumulate, groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, floor, lit, struct, xxhash64

from tallyworks.operators import constraints, dedup, joins, keys, merge, ranking
from tallyworks.operators.sequences import (
    RANGE_ID_COLUMN,
    SequenceSpec,
    chunk_by_range,
    with_lags,
    with_running_totals,
)
from tests.support import get_executed_plan, make_df, settings, values

KEY_VALUE_SCHEMA = "k int, v int"
JUNE = datetime(2026, 6, 1)
JULY = datetime(2026, 7, 1)


def make_key_value_df(spark, *rows):
    return make_df(spark, KEY_VALUE_SCHEMA, *[{"k": k, "v": v} for k, v in rows])


@pytest.fixture
def uneven_sequences():
    """Return one long sequence and many short ones, with gaps that leave some chunks empty or sparse."""
    rng = random.Random(11)
    lengths = {0: 150, **{key: rng.randint(1, 12) for key in range(1, 20)}}
    return [
        {"k": key, "t": time_step, "v": rng.choice([None, *range(-3, 9)])}
        for key, length in lengths.items()
        for time_step in sorted(rng.sample(range(300), length))
    ]


def group_consecutive_by_key(rows):
    return [list(group) for _, group in groupby(rows, lambda row: row["k"])]


def make_sequence_spec(chunk_width):
    return SequenceSpec(["k"], ["t"], chunk_width and floor(col("t") / chunk_width))


@pytest.mark.parametrize("chunk_width", [None, 1, 7, 40, 1000])
def test_lags_match_python_reference_for_any_chunk_width(
    spark, uneven_sequences, chunk_width
):
    df = make_df(spark, "k int, t int, v int", *uneven_sequences)
    expected = [
        (
            *row.values(),
            *[
                sequence[index - lag]["v"] if index >= lag else None
                for lag in (1, 2, 3)
            ],
        )
        for sequence in group_consecutive_by_key(uneven_sequences)
        for index, row in enumerate(sequence)
    ]
    assert (
        values(with_lags(df, make_sequence_spec(chunk_width), "v", ["a", "b", "c"]))
        == expected
    )


@pytest.mark.parametrize("chunk_width", [None, 1, 40])
def test_running_totals_match_python_reference_for_any_chunk_width(
    spark, uneven_sequences, chunk_width
):
    df = make_df(spark, "k int, t int, v int", *uneven_sequences).fillna(0)
    expected = []
    for sequence in group_consecutive_by_key(uneven_sequences):
        running_totals = list(accumulate(row["v"] or 0 for row in sequence))
        expected += [
            (row["k"], row["t"], running_total, running_totals[-1])
            for row, running_total in zip(sequence, running_totals)
        ]
    totals_df = with_running_totals(df, make_sequence_spec(chunk_width), ["v"])
    assert values(totals_df, "k", "t", "v_so_far", "v_total") == expected


def test_dedup_groups_null_keys_and_prefers_non_null_values(spark):
    df = make_key_value_df(
        spark, (1, None), (1, 5), (1, 3), (None, 2), (None, 4), (2, None)
    )
    assert values(dedup.min_row_per_key(df, ["k"], ["v"])) == [
        (1, 3),
        (2, None),
        (None, 2),
    ]
    assert values(dedup.latest_per_key(df, ["k"], ["v"])) == [
        (1, 5),
        (2, None),
        (None, 4),
    ]


def test_filter_latest_period_keeps_ties(spark):
    df = make_key_value_df(
        spark, (1, 5), (1, 5), (1, 3), (1, None), (2, None), (None, 9)
    )
    assert values(dedup.filter_latest_period(df, ["k"], "v")) == [(1, 5), (1, 5)]


def test_dedup_partially_reduces_duplicates_before_shuffle(spark):
    duplicates_df = spark.range(1000, numPartitions=4).selectExpr(
        "id % 2 AS k", "id AS v"
    )
    after_shuffle, before_shuffle = get_executed_plan(
        dedup.min_row_per_key(duplicates_df, ["k"], ["v"])
    ).split("Exchange")
    assert "Final" in after_shuffle and "Partial" in before_shuffle


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_lookup_join_splits_skewed_partition_against_aggregated_table(spark, how):
    skewed_df = spark.range(90_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS k", "sha2(string(id), 256) AS v"
    )
    lookup_df = spark.range(180_000).groupBy((col("id") % 90_000).alias("k")).count()
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "256k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256k",
    }
    with settings(spark, skew_join_conf):
        assert "skew=true" in get_executed_plan(
            joins.lookup_join(skewed_df, lookup_df, ["k"], how).agg(F.max(struct("*")))
        )


def test_skew_safe_left_join_matches_left_join(spark):
    left_df = make_key_value_df(spark, (1, 1), (1, 1), (2, 2), (None, 3))
    right_df = make_key_value_df(
        spark, (1, 7), (1, 7), (1, None), (4, 0), (None, 0)
    ).withColumnRenamed("v", "w")
    assert values(joins.skew_safe_left_join(left_df, right_df, ["k"])) == values(
        left_df.join(right_df, "k", "left")
    )


def test_null_safe_joins_match_null_keys_but_lookup_join_does_not(spark):
    left_df = make_key_value_df(spark, (1, 1), (2, 2), (None, 3))
    right_df = make_key_value_df(spark, (1, 0), (1, 0), (None, 0))
    assert values(joins.null_safe_semi_join(left_df, right_df, ["k"]), "v") == [1, 3]
    assert values(joins.null_safe_anti_join(left_df, right_df, ["k"]), "v") == [2]
    assert values(
        joins.lookup_join(left_df, right_df.select("k"), ["k"], "left_semi"), "v"
    ) == [1]


def test_surrogate_keys_are_unique_and_independent_of_partitioning(spark):
    def assign_keys(num_partitions):
        return values(
            keys.assign_surrogate_keys(
                spark.range(20_000).repartition(num_partitions), "key", ["id"], above=50
            )
        )

    assigned_keys = [key for _, key in assign_keys(3)]
    assert min(assigned_keys) > 50 and len(set(assigned_keys)) == 20_000
    assert assign_keys(3) == assign_keys(11)


def test_sequential_ids_are_gapless_across_partitions(spark):
    df = spark.range(50_000).selectExpr("if(id % 3 = 0, 7, id % 100) AS k", "-id AS v")
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered_rows = values(
            keys.assign_sequential_ids(df, "n", ["k", "v"], above=10)
        )
    assert [row_id for _, _, row_id in numbered_rows] == list(range(11, 50_011))
    assert keys.assign_sequential_ids(df.limit(0), "n", ["k", "v"]).isEmpty()


def test_update_matched_overwrites_with_nulls_and_never_inserts(spark):
    updated_df = merge.update_matched(
        make_key_value_df(spark, (1, 10), (2, 20)),
        make_key_value_df(spark, (1, None), (3, 30)),
        ["k"],
    )
    assert values(updated_df) == [(1, None), (2, 20)]


def test_upsert_scd1_timestamps_all_matched_rows_and_preserves_surrogate_keys(spark):
    target_rows = [
        {"key": 7 + k, "k": k, "v": 10 * k, "createdtm": JUNE} for k in (1, 2, 3)
    ]
    target_df = make_df(
        spark,
        f"key bigint, {KEY_VALUE_SCHEMA}, createdtm timestamp_ntz, changedtm timestamp_ntz",
        *target_rows,
    )
    *existing_rows, inserted_row = values(
        merge.upsert_scd1(
            target_df,
            make_key_value_df(spark, (1, 10), (2, None), (4, 40)),
            "k",
            "key",
            JULY,
        )
    )
    assert existing_rows == [
        (8, 1, 10, JUNE, JULY),
        (9, 2, None, JUNE, JULY),
        (10, 3, 30, JUNE, None),
    ]
    assert inserted_row[0] > 10 and inserted_row[1:] == (4, 40, JULY, None)


def test_sort_and_top_n_put_nulls_last(spark):
    df = make_key_value_df(spark, (1, None), (2, 7), (3, 2))
    assert [row.k for row in ranking.sort_nulls_last(df, ["v"]).collect()] == [3, 2, 1]
    assert values(
        ranking.top_n_rows(df, [asc_nulls_last("v")], 2), "position", "k"
    ) == [(1, 3), (2, 2)]


def test_grouping_sets_distinguish_null_group_from_grand_total(spark):
    totals_df = ranking.aggregate_grouping_sets(
        make_key_value_df(spark, (1, 1), (None, 2)),
        {"key": ["k"], "all": []},
        F.sum("v").alias("sum"),
    )
    assert values(totals_df, "grain", "k", "sum") == [
        ("all", None, 3),
        ("key", 1, 1),
        ("key", None, 2),
    ]


def test_violations_are_counted_per_rule(spark):
    rows = [
        (1, "ação"),
        (1, "ação "),
        (1, None),
        (None, "100"),
        (None, "9.5"),
        (2, "7"),
    ]
    df = make_df(spark, "k int, s string", *[{"k": k, "s": s} for k, s in rows])
    rules = [
        constraints.NotNull("k"),
        constraints.MaxLength("s", 4),
        constraints.FitsType("s", "decimal(3,1)"),
        constraints.Unique(["k"]),
        constraints.Unique(["k", "s"]),
    ]
    assert values(constraints.check_constraints(df, rules)) == [
        ("k", "not_null", 2),
        ("k", "unique", 1),
        ("k,s", "unique", 0),
        ("s", "fits_type", 3),
        ("s", "max_length", 1),
    ]
    assert (
        values(constraints.check_constraints(df.limit(0), rules), "violations")
        == [0] * 5
    )
    with pytest.raises(constraints.ConstraintError, match=r"unique\(k\): 1"):
        constraints.enforce(df, rules[3:])


def test_chunk_by_range_splits_sparse_ids_into_balanced_chunks(spark):
    df = spark.range(60_000).select(lit(1).alias("k"), xxhash64("id").alias("v"))
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        chunked_df, sequence_spec = chunk_by_range(df, ["k"], ["v"])
    chunk_sizes = values(chunked_df.groupBy(RANGE_ID_COLUMN).count(), "count")
    assert len(chunk_sizes) == 8 and max(chunk_sizes) < 15_000
    ids = values(df, "v")
    assert values(
        with_lags(chunked_df, sequence_spec, "v", ["before"]), "v", "before"
    ) == list(zip(ids, [None, *ids]))


def test_check_tables_uses_small_input_partitions_regardless_of_session_config(
    spark, tmp_path
):
    hashed_keys_df = spark.range(0, 3_000_000, 1, 12).select(
        xxhash64(col("id") % 2_999_990).alias("k")
    )
    hashed_keys_df.write.parquet(f"{tmp_path}/t")
    rules = [constraints.Unique(["k"]), constraints.FitsType("place", "decimal(6,0)")]
    with settings(
        spark,
        {
            "spark.sql.files.minPartitionNum": "1",
            "spark.sql.files.maxPartitionBytes": "1g",
        },
    ):
        df = spark.read.parquet(f"{tmp_path}/t").withColumn(
            "place", keys.row_index_in_partition()
        )
        report_df = constraints.check_tables({"t": df}, {"t": rules})
        assert values(report_df, "rule", "violations") == [
            ("fits_type", 0),
            ("unique", 10),
        ]
        assert spark.conf.get("spark.sql.files.maxPartitionBytes") == "1g"
