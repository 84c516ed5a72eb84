-- Monthly movements and sales by region and category, with subtotals.
-- uses: weekly_stock, room_dimension, product_dimension
SELECT month_start,
       ['region_category', 'region', 'category', 'all'][grouping(regiao, categoria) + 1] AS grain,
       regiao, categoria,
       count(*) AS row_count,
       coalesce(sum(entradas), 0)::BIGINT AS inflow,
       coalesce(sum(saidas), 0)::BIGINT AS outflow,
       coalesce(sum(saidas::DECIMAL(20, 0) * valor_venda_unitario), 0)::DECIMAL(38, 2) AS revenue,
       count(*) FILTER (ruptura_estoque) AS stockout_rows
FROM (SELECT *, date_trunc('month', semana_referencia)::DATE AS month_start FROM weekly_stock)
JOIN room_dimension USING (sala_id)
JOIN product_dimension USING (medicamento_id)
GROUP BY month_start, CUBE (regiao, categoria)
