-- Each series' variation of outflow, with its tier, margin and advice.
-- uses: forecast_history
WITH moments AS (
    SELECT sala_id, medicamento_id, count(*) AS history_rows,
           coalesce(avg(saidas), 0) AS mean, coalesce(stddev_pop(saidas), 0) AS deviation,
           CASE WHEN sum(saidas) > 0
                THEN 10000 * count(saidas) * sum(saidas::HUGEINT * saidas) // (sum(saidas) * sum(saidas)) - 10000
                ELSE 0 END AS squared_variation
    FROM forecast_history
    GROUP BY sala_id, medicamento_id
    HAVING count(*) >= 4
), tiers(lowest, name, margin, advice) AS (
    -- The tiers and their advice as planners read them, most predictable first.
    VALUES (0, 'ALTA', 10, 'Previsivel - manter estoque normal com 10% de margem'),
           (15, 'MEDIA', 25, 'Moderadamente previsivel - manter estoque com 25% de margem'),
           (30, 'BAIXA', 50, 'Baixa previsibilidade - manter estoque com 50% de margem'),
           (50, 'MUY BAIXA', 100, 'Muito imprevisivel - manter estoque com 100% de margem (dobro)')
)
SELECT sala_id, medicamento_id, history_rows, mean AS media_historica, deviation AS desvio_historico,
       CASE WHEN mean > 0 THEN 100 * deviation / mean ELSE 0 END AS coeficiente_variacao,
       name AS nivel_previsibilidade, margin AS estoque_adicional_percentual, advice AS recomendacao
FROM moments
JOIN tiers ON lowest * lowest <= squared_variation
QUALIFY lowest = max(lowest) OVER (PARTITION BY sala_id, medicamento_id)
