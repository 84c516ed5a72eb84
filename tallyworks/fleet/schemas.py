"""Schemas for the feed documents and the stored fleet tables."""

# Leaf fields are typed later, using rules stricter than a cast. Timestamps and coordinates parse to the same value
# regardless of their JSON representation, so they are read as strings, which is faster than variant.
FEED_BODY_SCHEMA = """
    hr: variant,
    l: array<struct<
        c: variant, cl: variant, sl: variant, qv: variant,
        vs: array<struct<p: variant, a: variant, ta: string, py: string, px: string>>>>"""

BRONZE_DOCUMENT_SCHEMA = f"coleta_id: bigint, ingestion_timestamp_utc: string, source: string, data: struct<{FEED_BODY_SCHEMA}>"

LANDED_POLLS_SCHEMA = "coleta_id bigint, ingest_date date"

QUARANTINE_SCHEMA = """
    coleta_id bigint, ingestion_timestamp_utc timestamp, ingest_date date, fonte string, corpo string, reason string"""

POSITIONS_SCHEMA = """
    coleta_id bigint, line_pos int, vehicle_pos int, ingestion_timestamp_utc timestamp, hora_referencia_api string,
    codigo_linha bigint, letreiro_linha string, sentido bigint, qtd_veiculos_linha bigint, prefixo_veiculo string,
    acessivel boolean, timestamp_captura timestamp, latitude double, longitude double"""

SILVER_SCHEMA = """
    ingestion_timestamp_utc timestamp, hora_referencia_api string, codigo_linha bigint, letreiro_linha string,
    sentido bigint, qtd_veiculos_linha bigint, prefixo_veiculo string, acessivel boolean,
    timestamp_captura timestamp, latitude double, longitude double, data_particao date, added_in_run int"""

ACTIVITY_SCHEMA = """
    codigo_linha bigint, letreiro_linha string, data_hora timestamp, qtd_veiculos_ativos bigint, data_particao date"""

GAP_SUMMARIES_SCHEMA = """
    prefixo_veiculo string, codigo_linha bigint, gap_micros bigint, gaps bigint, opened timestamp, closed timestamp,
    data_particao date"""

INTERVALS_SCHEMA = """
    prefixo_veiculo string, codigo_linha bigint, intervalo_medio_segundos double,
    qtd_intervalos_calculados bigint, qtd_capturas_total bigint"""

VEHICLE_SKETCHES_SCHEMA = (
    "codigo_linha bigint, captures bigint, vehicles binary, data_particao date"
)

LAST_POSITIONS_SCHEMA = """
    prefixo_veiculo string, timestamp_captura timestamp, codigo_linha bigint, letreiro_linha string,
    latitude double, longitude double, ingestion_timestamp_utc timestamp,
    coleta_id bigint, line_pos int, vehicle_pos int"""
