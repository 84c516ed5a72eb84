"""Key column names for requests, cases and status log rows."""

REQUEST_ID = "pedido_id"
CUSTOMER_ID = "cliente_id"
CASE_NUMBER = "numero_processo"
COURT_ALIAS = "tribunal_alias"

CASE_ID = "processo_id"
FETCHED_AT = "data_consulta"
PAYLOAD = "payload_bruto"
