-- Sum and number of each series' outflows from four weeks before 2026-07-06 on.
-- uses: weekly_stock
SELECT sala_id, medicamento_id, sum(saidas)::BIGINT AS recent_outflow, count(saidas) AS recent_rows,
       avg(saidas) AS mean_outflow
FROM weekly_stock
WHERE semana_referencia >= DATE '2026-06-08'
GROUP BY sala_id, medicamento_id
