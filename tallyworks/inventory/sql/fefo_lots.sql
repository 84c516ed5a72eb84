-- The lot to draw on in each week of each series: first expired, first out.
SELECT sala_id, medicamento_id, semana_referencia, lote_id, data_validade, data_validade < semana_referencia AS expired
FROM (SELECT DISTINCT sala_id, medicamento_id, semana_referencia FROM estoque_movimentacao_semanal)
JOIN lotes USING (sala_id, medicamento_id)
WHERE semana_referencia IS NOT NULL AND lote_id IS NOT NULL AND data_validade IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY sala_id, medicamento_id, semana_referencia
    ORDER BY expired, abs(data_validade - semana_referencia), CASE WHEN expired THEN -lote_id ELSE lote_id END
) = 1
