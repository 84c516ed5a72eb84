-- Days of the month's demand that each series' closing stock covers.
-- uses: weekly_stock
WITH months AS (
    SELECT sala_id, medicamento_id, date_trunc('month', semana_referencia)::DATE AS month_start,
           first(saldo_final ORDER BY semana_referencia DESC, saldo_final) FILTER (saldo_final IS NOT NULL) AS closing,
           sum(saidas) AS outflow,
           count(DISTINCT semana_referencia) FILTER (saidas IS NOT NULL) AS weeks
    FROM weekly_stock
    GROUP BY 1, 2, 3
)
SELECT sala_id, medicamento_id, month_start, closing AS closing_balance,
       outflow / nullif(weeks, 0) AS mean_weekly_outflow,
       ((sign(closing) * sign(outflow)
           * ((140 * abs(closing::HUGEINT) * weeks + abs(outflow)) // nullif(2 * abs(outflow), 0)))::DECIMAL(30, 0)
           * 0.1)::DECIMAL(18, 1) AS dias_cobertura
FROM months
