-- Per step, the actual outflows of the modelled series and the error of their history means.
-- uses: weekly_stock, linear_forecasts, predictability
SELECT semana_numero, count(*) AS series_count, avg(actual) AS mean_actual,
       avg(abs(actual - media_historica)) AS baseline_mae
FROM linear_forecasts
JOIN predictability USING (sala_id, medicamento_id)
JOIN (
    SELECT sala_id, medicamento_id, semana_referencia AS data_previsao, sum(saidas) AS actual
    FROM weekly_stock
    GROUP BY ALL
) USING (sala_id, medicamento_id, data_previsao)
WHERE actual IS NOT NULL
GROUP BY semana_numero
