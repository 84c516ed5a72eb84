-- Each series' limits per month, from all its fact rows before that month.
-- uses: weekly_stock
WITH months AS (
    SELECT DISTINCT sala_id, medicamento_id, date_trunc('month', semana_referencia)::DATE AS mes_referencia
    FROM weekly_stock
), moments AS (
    SELECT sala_id, medicamento_id, mes_referencia, greatest(count(saidas), 1) AS known,
           4 * greatest(sum(saidas), 0) AS cycles,
           CASE WHEN sum(saidas) > 0
                THEN 10000 * count(saidas) * sum(saidas::HUGEINT * saidas) // (sum(saidas) * sum(saidas)) - 10000
                ELSE 0 END AS squared_variation
    FROM months
    JOIN weekly_stock USING (sala_id, medicamento_id)
    WHERE semana_referencia < mes_referencia
    GROUP BY sala_id, medicamento_id, mes_referencia
    HAVING count(*) >= 4
), graded AS (
    SELECT *, CASE WHEN squared_variation < 15 * 15 THEN 10 WHEN squared_variation < 30 * 30 THEN 25
                   WHEN squared_variation < 50 * 50 THEN 50 ELSE 100 END AS margin,
           round_even(cycles * margin / known, 0)::BIGINT AS lower_cents,
           round_even(cycles * (100 + margin) / known, 0)::BIGINT AS upper_cents
    FROM moments
)
SELECT sala_id, medicamento_id, mes_referencia, margin AS estoque_adicional_percentual,
       (lower_cents * 0.01)::DECIMAL(10, 2) AS limite_inferior, (upper_cents * 0.01)::DECIMAL(10, 2) AS limite_superior
FROM graded
WHERE upper_cents < 1e10
