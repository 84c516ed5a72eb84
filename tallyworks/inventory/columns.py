"""Key column names for the inventory tables."""

from pyspark.sql import Column
from pyspark.sql.functions import trunc

ROOM_ID = "sala_id"
PRODUCT_ID = "medicamento_id"
LOT_ID = "lote_id"
WEEK = "semana_referencia"
EXPIRY_DATE = "data_validade"

SERIES_KEY = [ROOM_ID, PRODUCT_ID]
FACT_GRAIN = [ROOM_ID, PRODUCT_ID, LOT_ID, WEEK]


def month_start() -> Column:
    """Truncate a row's week date to the first day of its month."""
    return trunc(WEEK, "month").alias("month_start")
