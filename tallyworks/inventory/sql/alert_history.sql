-- The alert level of every past week, counted per room and month.
-- uses: weekly_stock, lot_dimension
SELECT sala_id,
       date_trunc('month', semana_referencia)::DATE AS month_start,
       CASE WHEN saldo_final = 0 THEN 'RUPTURA'
            WHEN saldo_final <= limite_inferior THEN 'CRÍTICO'
            WHEN data_validade - semana_referencia BETWEEN 1 AND 30 THEN 'VENCIMENTO PRÓXIMO'
            WHEN saldo_final <= 2 * limite_inferior THEN 'ATENÇÃO'
            ELSE 'OK' END AS nivel_alerta,
       count(*) AS row_count,
       count(DISTINCT medicamento_id) AS products
FROM weekly_stock
JOIN lot_dimension USING (lote_id)
WHERE saldo_final IS NOT NULL
GROUP BY ALL
