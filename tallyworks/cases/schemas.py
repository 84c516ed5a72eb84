"""Schemas for court payloads and the stored case tables."""

from tallyworks.sources.raw import CASES, SCHEMAS

# Leaf fields are read as variant and cast later, because courts sometimes send numeric codes as strings.
DETAILS_SCHEMA = """
    dataAjuizamento: variant, grau: variant, nivelSigilo: variant, tribunal: variant,
    classe: struct<codigo: variant, nome: variant>,
    formato: struct<codigo: variant, nome: variant>,
    sistema: struct<codigo: variant, nome: variant>,
    orgaoJulgador: struct<codigo: variant, nome: variant, codigoMunicipioIBGE: variant>,
    assuntos: array<struct<codigo: variant, nome: variant>>"""

DOCKET_SCHEMA = """
    movimentos: array<struct<
        codigo: variant, nome: variant, dataHora: variant, orgaoJulgador: struct<nome: variant>>>"""

REGISTRY_SCHEMA = f"{SCHEMAS[CASES]}, pedido_id bigint"

# The payload is stored as the tie-breaker for fetches with the same timestamp.
WATCHED_REGISTRY_SCHEMA = f"{SCHEMAS[CASES]}, status_fetched_at timestamp_ntz, refreshed boolean, payload_bruto string"

REJECTED_REQUESTS_SCHEMA = (
    "pedido_id bigint, numero string, nome_cliente string, reason string"
)

LOOKUPS_SCHEMA = """
    processo_id bigint, outcome string, data_consulta timestamp_ntz, payload_bruto string, grau string,
    docket_entries int, http_status int"""
