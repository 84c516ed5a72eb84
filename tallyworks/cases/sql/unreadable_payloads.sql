-- The registered cases whose newest payload is not a JSON object.
-- uses: newest_statuses
SELECT id, numero_processo, data_consulta AS status_fetched_at, payload_bruto
FROM processos
JOIN newest_statuses ON processo_id = id
WHERE document IS NULL
