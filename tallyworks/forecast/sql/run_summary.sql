-- Series per tier, beside the totals of the whole run.
-- uses: forecast_history, predictability
SELECT nivel_previsibilidade, count(*) AS series_count,
       (SELECT count(*) FROM forecast_history) AS history_rows,
       (SELECT count(DISTINCT sala_id) FROM forecast_history) AS rooms,
       (SELECT count(DISTINCT medicamento_id) FROM forecast_history) AS products,
       (SELECT max(semana_referencia) FROM forecast_history) AS last_week,
       (SELECT 12 * count(*) FROM predictability) AS forecast_rows,
       (SELECT max(semana_referencia) + 7 FROM forecast_history) AS first_forecast,
       (SELECT max(semana_referencia) + 84 FROM forecast_history) AS last_forecast
FROM predictability
GROUP BY nivel_previsibilidade
