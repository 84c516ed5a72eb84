-- The balance and price that each series' order is worked out from.
-- uses: weekly_stock, predictability, product_dimension
SELECT sala_id, medicamento_id, nivel_previsibilidade, semana_referencia AS last_week,
       greatest(saldo_final, 0) AS saldo_atual, preco_unitario
FROM predictability
JOIN product_dimension USING (medicamento_id)
LEFT JOIN (SELECT * FROM weekly_stock WHERE saldo_final IS NOT NULL) USING (sala_id, medicamento_id)
QUALIFY row_number() OVER (PARTITION BY sala_id, medicamento_id ORDER BY semana_referencia DESC, saldo_final) = 1
