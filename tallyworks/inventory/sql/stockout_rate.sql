-- Share of rows flagged as stock-outs per product and month.
-- uses: weekly_stock
SELECT medicamento_id, date_trunc('month', semana_referencia)::DATE AS month_start,
       count(*) AS row_count,
       count(*) FILTER (ruptura_estoque) AS stockout_rows,
       stockout_rows / row_count AS stockout_rate,
       count(DISTINCT sala_id) FILTER (ruptura_estoque) AS rooms_affected
FROM weekly_stock
GROUP BY 1, 2
