-- The outcome of the last recorded answer for each court and number, with the document of a hit.
SELECT tribunal_alias, numero_processo,
       CASE WHEN http_status >= 400 OR json_type(body) IS DISTINCT FROM 'OBJECT' THEN 'error'
            WHEN json_type(body, '$.hits.hits[0]._source') = 'OBJECT' THEN 'hit'
            ELSE 'miss' END AS answer,
       CASE WHEN answer = 'hit' THEN body -> '$.hits.hits[0]._source' END AS found
FROM (SELECT *, CASE WHEN json_valid(corpo) THEN corpo END AS body FROM respostas_busca)
QUALIFY resposta_id = max(resposta_id) OVER (PARTITION BY tribunal_alias, numero_processo)
