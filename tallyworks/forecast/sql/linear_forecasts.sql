-- Twelve steps per series by fixed weights, each prediction becoming the newest lag.
-- uses: forecast_history, model_features
WITH RECURSIVE starts AS (
    SELECT *
    FROM model_features
    QUALIFY count(*) OVER (PARTITION BY sala_id, medicamento_id) >= 10
        AND row_number() OVER (PARTITION BY sala_id, medicamento_id ORDER BY semana_referencia DESC, lote_id DESC) = 1
), steps(sala_id, medicamento_id, step, a, b, c, d) AS (
    SELECT sala_id, medicamento_id, 0, lag_1::DOUBLE, lag_2::DOUBLE, lag_3::DOUBLE, lag_4::DOUBLE FROM starts
    UNION ALL
    SELECT sala_id, medicamento_id, step + 1, a / 2 + b / 4 + c / 8 + d / 8, a, b, c FROM steps WHERE step < 12
)
SELECT sala_id, medicamento_id, step AS semana_numero,
       (SELECT max(semana_referencia) FROM forecast_history) + 7 * step AS data_previsao,
       greatest(a, 0) AS previsao_saidas
FROM steps
WHERE step > 0
