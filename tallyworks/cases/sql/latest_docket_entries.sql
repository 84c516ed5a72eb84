-- The most recent docket entry of each registered case whose newest payload is readable.
-- uses: newest_statuses, docket_entries
SELECT s.processo_id, p.numero_processo, data_consulta, nome, codigo, data_hora, orgao_nome
FROM newest_statuses s
JOIN processos p ON p.id = s.processo_id
LEFT JOIN docket_entries e ON e.processo_id = s.processo_id
WHERE document IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY s.processo_id ORDER BY coalesce(data_hora, '') DESC, entry_pos) = 1
