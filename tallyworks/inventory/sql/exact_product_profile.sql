-- Per product, the true rooms and lots, and all outflows, from which its true quantiles can be read.
SELECT medicamento_id, count(*) AS row_count, max(semana_referencia) AS last_week,
       count(DISTINCT sala_id) AS rooms, count(DISTINCT lote_id) AS lots,
       list(saidas) FILTER (saidas IS NOT NULL) AS outflows
FROM estoque_movimentacao_semanal
WHERE medicamento_id IS NOT NULL
GROUP BY medicamento_id
ORDER BY medicamento_id
