-- The case details as they were known at the end of 2026-06-15.
-- uses: parsed_statuses
WITH known AS (
    SELECT *
    FROM parsed_statuses
    WHERE data_consulta::DATE <= DATE '2026-06-15'
    QUALIFY row_number() OVER (PARTITION BY processo_id ORDER BY data_consulta DESC, payload_bruto DESC) = 1
)
SELECT id, numero_processo, data_consulta AS status_fetched_at, false AS refreshed,
       processos.* EXCLUDE (id, cliente_id, numero_processo, tribunal_alias, ultima_atualizacao)
FROM processos
LEFT JOIN known ON processo_id = id
WHERE document IS NULL
UNION ALL BY NAME
SELECT id, numero_processo, data_consulta AS status_fetched_at, true AS refreshed,
       known.* EXCLUDE (processo_id, data_consulta, payload_bruto, document)
FROM processos
JOIN known ON processo_id = id
WHERE document IS NOT NULL
