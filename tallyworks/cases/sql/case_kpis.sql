-- Case counts and the latest update and fetch, per customer and overall.
-- uses: refreshed_registry, newest_statuses
SELECT grouping(cliente_id) = 1 AS is_total, cliente_id, nome, count(*) AS case_count,
       count(*) - count(ultima_atualizacao) AS never_updated,
       max(ultima_atualizacao) AS last_update, max(data_consulta) AS last_fetch
FROM refreshed_registry
LEFT JOIN clientes USING (cliente_id)
LEFT JOIN newest_statuses ON processo_id = id
GROUP BY GROUPING SETS ((cliente_id, nome), ())
