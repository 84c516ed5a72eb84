-- The flat forecasts of series with at least 4 history rows and fewer than 10 usable ones.
-- uses: forecast_history, model_features
WITH short_series AS (
    SELECT sala_id, medicamento_id,
           (round_even(greatest(100 * sum(f.saidas) / nullif(count(f.saidas), 0), 0), 0)::BIGINT
               * 0.01)::DECIMAL(10, 2) AS level
    FROM forecast_history
    LEFT JOIN model_features f USING (sala_id, medicamento_id, semana_referencia, lote_id)
    GROUP BY sala_id, medicamento_id
    HAVING count(*) >= 4 AND count(f.saidas) < 10
)
SELECT sala_id, medicamento_id, step AS semana_numero,
       (SELECT max(semana_referencia) FROM forecast_history) + 7 * step AS data_previsao,
       level AS previsao_saidas, level AS limite_inferior, level AS limite_superior
FROM (SELECT *, unnest(range(1, 13))::INTEGER AS step FROM short_series)
