-- Outflow over mean stock per series and quarter.
-- uses: weekly_stock
SELECT sala_id, medicamento_id, date_trunc('quarter', semana_referencia)::DATE AS quarter_start,
       coalesce(sum(saidas), 0)::BIGINT AS total_outflow,
       avg((saldo_inicial::BIGINT + saldo_final) / 2) AS mean_stock,
       total_outflow / nullif(mean_stock, 0) AS turnover
FROM weekly_stock
GROUP BY 1, 2, 3
