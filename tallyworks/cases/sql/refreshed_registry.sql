-- The registry after the refresh of 2026-07-06.
-- uses: newest_statuses
WITH usable AS (SELECT * FROM newest_statuses WHERE document IS NOT NULL)
SELECT * FROM processos WHERE id NOT IN (SELECT processo_id FROM usable)
UNION ALL BY NAME
SELECT id, cliente_id, numero_processo, tribunal_alias, TIMESTAMP '2026-07-06 07:00:00' AS ultima_atualizacao,
       usable.* EXCLUDE (processo_id, data_consulta, payload_bruto, document)
FROM processos
JOIN usable ON processo_id = id
