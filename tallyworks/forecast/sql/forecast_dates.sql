-- The series, steps and dates of a run's forecasts, without the learned columns.
-- uses: forecast_history, predictability
SELECT sala_id, medicamento_id, step AS semana_numero,
       (SELECT max(semana_referencia) FROM forecast_history) + 7 * step AS data_previsao
FROM (SELECT *, unnest(range(1, 13))::INTEGER AS step FROM predictability)
