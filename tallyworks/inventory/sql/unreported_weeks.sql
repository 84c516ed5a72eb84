-- The weeks that each series lacks between its dates and up to 2026-07-06.
WITH dates AS (
    SELECT *, lead(d) OVER (PARTITION BY sala_id, medicamento_id ORDER BY d) AS next_date
    FROM (SELECT DISTINCT sala_id, medicamento_id, semana_referencia AS d FROM estoque_movimentacao_semanal)
    WHERE sala_id IS NOT NULL AND medicamento_id IS NOT NULL AND d IS NOT NULL
)
SELECT sala_id, medicamento_id,
       d + unnest(range(7, coalesce(next_date, DATE '2026-07-07') - d, 7))::INTEGER AS semana_referencia,
       CASE WHEN next_date IS NULL THEN 'tail' ELSE 'interior' END AS kind
FROM dates
