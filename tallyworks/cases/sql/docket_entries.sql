-- Every entry in the docket of each registered case's newest payload.
-- uses: newest_statuses
SELECT processo_id, entry_pos::INTEGER AS entry_pos, numero_processo, cliente_id, entry ->> 'nome' AS nome,
       TRY_CAST(regexp_extract(entry ->> 'codigo', '^([+-]?\d+)(\.0*)?$', 1) AS BIGINT) AS codigo,
       entry ->> 'dataHora' AS data_hora, entry ->> '$.orgaoJulgador.nome' AS orgao_nome
FROM (
    SELECT processo_id, unnest(docket) AS entry, generate_subscripts(docket, 1) - 1 AS entry_pos
    FROM (SELECT processo_id, json_extract(document, '$.movimentos[*]') AS docket FROM newest_statuses)
)
JOIN processos ON id = processo_id
