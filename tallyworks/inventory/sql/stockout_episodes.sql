-- Unbroken runs of stock-out weeks per series.
-- uses: weekly_stock
WITH weeks AS (
    SELECT sala_id, medicamento_id, semana_referencia AS d, coalesce(bool_or(ruptura_estoque), false) AS is_out
    FROM weekly_stock
    GROUP BY 1, 2, 3
), marked AS (
    SELECT *, coalesce(lag(is_out) OVER by_week AND d - lag(d) OVER by_week <= 7, false) AS continues,
           max(d) OVER (PARTITION BY sala_id, medicamento_id) AS series_end
    FROM weeks
    WINDOW by_week AS (PARTITION BY sala_id, medicamento_id ORDER BY d)
), numbered AS (
    SELECT *, count(*) FILTER (NOT continues) OVER (PARTITION BY sala_id, medicamento_id ORDER BY d) AS episode
    FROM marked
    WHERE is_out
)
SELECT sala_id, medicamento_id, min(d) AS first_week, max(d) AS last_week, count(*) AS weeks,
       max(d) = max(series_end) AS ongoing
FROM numbered
GROUP BY sala_id, medicamento_id, episode
