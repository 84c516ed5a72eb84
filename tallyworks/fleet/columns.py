"""Names of the columns that identify polls and captures."""

POLL_ID = "coleta_id"
INGESTED_AT = "ingestion_timestamp_utc"
INGEST_DATE = "ingest_date"

VEHICLE_ID = "prefixo_veiculo"
CAPTURED_AT = "timestamp_captura"
CAPTURE_DATE = "data_particao"
LINE_CODE = "codigo_linha"
LINE_SIGN = "letreiro_linha"

CAPTURE_KEY = [CAPTURED_AT, VEHICLE_ID]
ARRIVAL_ORDER = [INGESTED_AT, POLL_ID, "line_pos", "vehicle_pos"]
