"""Dimensions of the inventory star schema: rooms, products, customers, lots and time."""

from dataclasses import dataclass
from datetime import datetime
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, row_number

from tallyworks.functions.dates import calendar_attributes
from tallyworks.inventory.columns import EXPIRY_DATE, LOT_ID, PRODUCT_ID, ROOM_ID, WEEK
from tallyworks.operators.dedup import latest_per_key
from tallyworks.operators.joins import lookup_join
from tallyworks.operators.keys import assign_surrogate_keys, max_key_subquery
from tallyworks.operators.merge import upsert_scd1, with_audit_columns

LOT_ATTRIBUTES = ["data_fabricacao", EXPIRY_DATE, "quantidade_inicial"]


@dataclass(frozen=True)
class MasterDimension:
    """An SCD Type 1 dimension loaded from repeated exports of a master table."""

    natural_key: str
    surrogate_key: str
    attributes: tuple[str, ...]

    def current_members(self, exports: DataFrame) -> DataFrame:
        """Return the latest row per non-null natural key, breaking load-time ties by greatest attribute values."""
        valid_exports = exports.filter(col(self.natural_key).isNotNull())
        latest = latest_per_key(
            valid_exports, [self.natural_key], ["createdt", *self.attributes]
        )
        return latest.select(self.natural_key, *self.attributes)

    def merge(
        self, existing: DataFrame, exports: DataFrame, now: datetime
    ) -> DataFrame:
        """Upsert the latest exported rows into the existing dimension and return the result."""
        return upsert_scd1(
            existing,
            self.current_members(exports),
            self.natural_key,
            self.surrogate_key,
            now,
        )


ROOM_DIMENSION = MasterDimension(
    ROOM_ID, "sala_key", ("nome", "regiao", "cidade", "uf", "capacidade_m3")
)
PRODUCT_DIMENSION = MasterDimension(
    PRODUCT_ID,
    "medicamento_key",
    (
        "nome",
        "categoria",
        "fabricante",
        "principio_ativo",
        "preco_unitario",
        "validade_dias_padrao",
        "armazenamento_refrigerado",
    ),
)
CUSTOMER_DIMENSION = MasterDimension(
    "cliente_id",
    "cliente_key",
    ("nome", "tipo_cliente", "cidade", "uf", "sala_id_principal"),
)


def attach_unit_price(df: DataFrame, products: DataFrame) -> DataFrame:
    """Add the list price ``preco_unitario``, null for unknown products. ``products`` must be unique by id."""
    return lookup_join(df, products.select(PRODUCT_ID, "preco_unitario"), [PRODUCT_ID])


def _all_values_equal(column: str) -> Column:
    return (count(column) == 0) | (
        (count(column) == count("*")) & (F.min(column) == F.max(column))
    )


def check_lot_consistency(lots: DataFrame) -> DataFrame:
    """Return one row per lot id, with an ``agreed`` flag that is true if all its rows have identical attributes."""
    is_consistent = reduce(and_, map(_all_values_equal, LOT_ATTRIBUTES))
    attribute_aggs = [F.min(name).alias(name) for name in LOT_ATTRIBUTES]
    return (
        lots.filter(col(LOT_ID).isNotNull())
        .groupBy(LOT_ID)
        .agg(is_consistent.alias("agreed"), *attribute_aggs)
    )


def get_consistent_lots(lots: DataFrame) -> DataFrame:
    """Deduplicate lots by id, excluding those with conflicting attributes."""
    return check_lot_consistency(lots).filter("agreed").drop("agreed")


def find_conflicting_lot_rows(lots: DataFrame) -> DataFrame:
    """Return the full raw rows of lots with conflicting attributes, for manual review."""
    return lookup_join(
        lots,
        check_lot_consistency(lots).filter("NOT agreed").select(LOT_ID),
        [LOT_ID],
        "left_semi",
    )


def build_dim_lot(lots: DataFrame, now: datetime) -> DataFrame:
    """Build the lot dimension. Conflicting lots are excluded because any version could have the wrong expiry date."""
    keyed_lots = assign_surrogate_keys(get_consistent_lots(lots), "lote_key", [LOT_ID])
    return with_audit_columns(keyed_lots, now, created="createdt", changed_now=True)


def extend_dim_time(
    dim_time: DataFrame, df: DataFrame, date_column: str, now: datetime
) -> DataFrame:
    """Return new time dimension rows for dates in ``date_column`` that are not yet present. Gaps are not filled."""
    new_dates = (
        df.select(col(date_column).alias(WEEK))
        .dropna()
        .distinct()
        .join(dim_time, WEEK, "left_anti")
    )
    # An unpartitioned window is safe here: the number of distinct dates is bounded regardless of ledger size.
    numbered = new_dates.withColumn(
        "tempo_key", row_number().over(Window.orderBy(WEEK)).cast("bigint")
    )
    surrogate_key = col("tempo_key") + max_key_subquery(dim_time, "tempo_key")
    with_attributes = numbered.withColumns(
        {"tempo_key": surrogate_key, **calendar_attributes(WEEK)}
    )
    return with_audit_columns(
        with_attributes, now, created="createdt", changed_now=True
    )
