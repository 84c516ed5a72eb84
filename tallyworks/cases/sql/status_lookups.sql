-- The outcome of looking every registered case up on 2026-07-06, without the payload text.
-- uses: search_outcomes
SELECT id AS processo_id, coalesce(answer, 'error') AS outcome,
       CASE WHEN answer = 'hit' THEN TIMESTAMP '2026-07-06 06:00:00' END AS data_consulta,
       found ->> 'grau' AS grau,
       CASE WHEN answer = 'hit' THEN coalesce(json_array_length(found, '$.movimentos'), 0) END::INTEGER
           AS docket_entries
FROM processos
LEFT JOIN search_outcomes USING (tribunal_alias, numero_processo)
