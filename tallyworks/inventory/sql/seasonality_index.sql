-- Each product's mean outflow per month of the year, relative to its overall mean.
-- uses: weekly_stock
SELECT medicamento_id, month(semana_referencia)::INTEGER AS mes, count(*) AS row_count, avg(saidas) AS mean_outflow,
       avg(saidas) / nullif(max(overall), 0) AS seasonal_index
FROM (SELECT *, avg(saidas) OVER (PARTITION BY medicamento_id) AS overall FROM weekly_stock WHERE saidas IS NOT NULL)
GROUP BY 1, 2
