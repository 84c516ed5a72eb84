-- Cover, days to expiry, alert level and reason of the current stock on 2026-07-06.
-- uses: current_stock, lot_dimension, recent_demand
WITH graded AS (
    SELECT *,
           (data_validade - DATE '2026-07-06')::INTEGER AS days_left,
           sign(saldo_final) * sign(recent_outflow)
               * ((140 * abs(saldo_final::HUGEINT) * recent_rows + abs(recent_outflow))
                   // nullif(2 * abs(recent_outflow), 0)) AS tenths,
           CASE WHEN saldo_final = 0 THEN 'RUPTURA'
                WHEN saldo_final <= limite_inferior THEN 'CRÍTICO'
                WHEN days_left BETWEEN 1 AND 30 THEN 'VENCIMENTO PRÓXIMO'
                WHEN saldo_final <= 2 * limite_inferior THEN 'ATENÇÃO'
                ELSE 'OK' END AS nivel_alerta
    FROM current_stock
    JOIN lot_dimension USING (lote_id)
    LEFT JOIN recent_demand USING (sala_id, medicamento_id)
    WHERE saldo_final IS NOT NULL
)
SELECT sala_id, medicamento_id, lote_id, semana_referencia, saldo_final AS saldo_atual, limite_inferior,
       TRY_CAST(tenths::DECIMAL(30, 0) * 0.1 AS DECIMAL(10, 1)) AS dias_cobertura,
       data_validade, days_left AS dias_para_vencer, nivel_alerta,
       CASE nivel_alerta
           WHEN 'RUPTURA' THEN 'Sem estoque disponível'
           WHEN 'CRÍTICO' THEN 'Saldo abaixo do limite mínimo (' || limite_inferior || ' un.)'
           WHEN 'VENCIMENTO PRÓXIMO' THEN 'Lote vence em ' || days_left || ' dias'
           WHEN 'ATENÇÃO' THEN 'Saldo próximo ao limite mínimo'
           ELSE 'Estoque saudável' END AS motivo_alerta
FROM graded
