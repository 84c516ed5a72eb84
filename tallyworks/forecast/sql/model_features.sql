-- The usable history rows with their lags, calendar features and holdout flag.
-- uses: forecast_history
WITH usable AS (
    SELECT *, lag(saidas, 1) OVER in_order AS lag_1, lag(saidas, 2) OVER in_order AS lag_2,
           lag(saidas, 3) OVER in_order AS lag_3, lag(saidas, 4) OVER in_order AS lag_4
    FROM forecast_history
    WINDOW in_order AS (PARTITION BY sala_id, medicamento_id ORDER BY semana_referencia, lote_id)
    QUALIFY list_count([saidas, lag_1, lag_2, lag_3, lag_4]) = 5
)
SELECT *, dayofweek(semana_referencia)::INTEGER AS dia_semana, month(semana_referencia)::INTEGER AS mes,
       quarter(semana_referencia)::INTEGER AS trimestre, year(semana_referencia)::INTEGER AS ano,
       row_number() OVER (PARTITION BY sala_id, medicamento_id ORDER BY semana_referencia DESC, lote_id DESC)
           <= (count(*) OVER (PARTITION BY sala_id, medicamento_id) + 4) // 5 AS is_holdout
FROM usable
