-- Each series' first and last week and its least closing balance in the last one.
SELECT sala_id, medicamento_id, min(semana_referencia) AS first_week, last_week,
       min(saldo_final) FILTER (semana_referencia = last_week) AS saldo_final
FROM (
    SELECT *, max(semana_referencia) OVER (PARTITION BY sala_id, medicamento_id) AS last_week
    FROM estoque_movimentacao_semanal
    WHERE sala_id IS NOT NULL AND medicamento_id IS NOT NULL AND semana_referencia IS NOT NULL
)
GROUP BY sala_id, medicamento_id, last_week
