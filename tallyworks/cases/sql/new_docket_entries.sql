-- The entries that a case's first fetched docket lacked, with the fetch that first showed each.
-- uses: parsed_statuses
WITH dockets AS (
    SELECT processo_id, cliente_id, data_consulta, json_extract(document, '$.movimentos[*]') AS docket,
           min(data_consulta) OVER (PARTITION BY processo_id) AS watched_since
    FROM parsed_statuses
    JOIN processos ON id = processo_id
    WHERE json_type(document, '$.movimentos') = 'ARRAY'
)
SELECT processo_id, TRY_CAST(regexp_extract(entry ->> 'codigo', '^([+-]?\d+)(\.0*)?$', 1) AS BIGINT) AS codigo,
       entry ->> 'nome' AS nome, entry ->> 'dataHora' AS data_hora, cliente_id, min(data_consulta) AS first_seen
FROM (SELECT * EXCLUDE (docket), unnest(docket) AS entry FROM dockets)
GROUP BY 1, 2, 3, 4, 5
HAVING first_seen > min(watched_since)
