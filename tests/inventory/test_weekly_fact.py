import re
from datetime import date
from decimal import Decimal

import pytest

from tallyworks.inventory import facts, schemas
from tallyworks.sources.raw import LEDGER, LIMITS
from tests.inventory.test_rules import (
    SERIES_KEY,
    make_single_id_dimensions,
    make_movement,
)
from tests.support import get_executed_plan, make_df, values


def test_lots_and_limits_are_not_broadcast_and_deduplication_adds_no_shuffle(spark):
    movements_df = make_df(
        spark,
        LEDGER,
        make_movement(0, saldo_final=9),
        make_movement(0, saldo_final=4),
        make_movement(5),
        make_movement(52, saldo_final=1),
    )
    july_key = {**SERIES_KEY, "mes_referencia": date(2026, 7, 1)}
    limits_df = make_df(
        spark,
        LIMITS,
        july_key,
        july_key | {"limite_inferior": Decimal(8)},
        july_key | {"limite_inferior": Decimal(9)},
    )
    weekly_df = facts.build_weekly_stock(
        movements_df, make_single_id_dimensions(spark), limits_df
    )
    plan = get_executed_plan(weekly_df)
    assert not re.search("Exchange hashpartitioning.*semana_referencia", plan)
    assert plan.count("ShuffledHashJoin") == 2
    assert values(weekly_df, "saldo_final", "limite_inferior") == [
        (1, None),
        (4, 8),
        (None, None),
    ]


@pytest.mark.parametrize(
    "schema, bits",
    [(LEDGER, 31), (schemas.EXTENDED_LEDGER, 63)],
    ids=["raw", "extended"],
)
def test_quantities_keep_type_and_value_across_full_integer_range(spark, schema, bits):
    quantities = [
        None,
        0,
        -1,
        2**15,
        2**16 - 1,
        2**16,
        -(2**16) - 1,
        2**bits - 1,
        -(2**bits),
    ]
    measure_columns = facts.MEASURES[:4]
    movements_df = make_df(
        spark,
        schema,
        *[
            make_movement(i, **dict(zip(measure_columns, (quantities * 2)[i:])))
            for i in range(len(quantities))
        ],
    )
    weekly_df = facts.build_weekly_stock(
        movements_df, make_single_id_dimensions(spark), make_df(spark, LIMITS)
    )
    assert (
        weekly_df.select(*measure_columns).dtypes
        == movements_df.select(*measure_columns).dtypes
    )
    assert values(weekly_df, "semana_referencia", *measure_columns) == values(
        movements_df, "semana_referencia", *measure_columns
    )


def test_room_and_product_keys_are_joined_after_both_shuffles(spark):
    dimension_names = ("sala", "medicamento", "lote")
    dimension_dfs = [
        make_df(
            spark,
            f"{name}_id bigint, {name}_key bigint",
            {f"{name}_id": 1, f"{name}_key": 7},
        )
        for name in dimension_names
    ]
    movements_df = make_df(spark, LEDGER, make_movement(0), make_movement(0, sala_id=2))
    limits_df = make_df(spark, LIMITS)
    weekly_df = facts.build_weekly_stock(
        movements_df, facts.Dimensions(*dimension_dfs), limits_df
    )
    plan = get_executed_plan(weekly_df)
    assert max(
        plan.index("Join [sala_id"), plan.index("Join [medicamento_id")
    ) < plan.index("Join [lote_id")
    assert values(weekly_df, "sala_key", "medicamento_key", "lote_key") == [(7, 7, 7)]
