-- The weeks to forecast for each product, with its mean weekly total and the actual total.
-- uses: weekly_stock
WITH totals AS (
    SELECT medicamento_id, date_trunc('week', semana_referencia)::DATE AS monday, coalesce(sum(saidas), 0) AS units
    FROM weekly_stock
    GROUP BY ALL
), steps AS (
    SELECT medicamento_id, sum(units) / ((DATE '2026-03-30' - min(monday)) / 7 + 1) AS baseline,
           unnest(range(1, 13))::INTEGER AS step
    FROM totals
    WHERE monday BETWEEN DATE '2023-01-02' AND DATE '2026-03-30'
    GROUP BY medicamento_id
    HAVING count(*) >= 14
)
SELECT s.medicamento_id, step AS semana_numero, DATE '2026-03-30' + 7 * step AS data_previsao, baseline,
       coalesce(units, 0)::DOUBLE AS actual
FROM steps s
LEFT JOIN totals t ON t.medicamento_id = s.medicamento_id AND monday = DATE '2026-03-30' + 7 * step
