-- Units of each lot sold and lost when lots are used in expiry order, one lot after the other.
-- uses: lot_dimension, weekly_stock, recent_demand
WITH RECURSIVE drawn AS (
    SELECT sala_id, medicamento_id, lote_id, sum(saidas) AS units FROM weekly_stock GROUP BY ALL
), stock AS MATERIALIZED (
    SELECT sala_id, medicamento_id, lote_id, data_validade,
           greatest(coalesce(quantidade_inicial, 0) - coalesce(units, 0), 0)::BIGINT AS remaining,
           CASE WHEN recent_outflow > 0 THEN recent_outflow * (data_validade - DATE '2026-07-06') // (7 * recent_rows)
                ELSE 0 END::BIGINT AS demand,
           row_number() OVER (PARTITION BY sala_id, medicamento_id ORDER BY data_validade, lote_id) AS n
    FROM (SELECT DISTINCT sala_id, medicamento_id, lote_id FROM lotes)
    JOIN lot_dimension USING (lote_id)
    LEFT JOIN drawn USING (sala_id, medicamento_id, lote_id)
    LEFT JOIN recent_demand USING (sala_id, medicamento_id)
    WHERE sala_id IS NOT NULL AND medicamento_id IS NOT NULL AND data_validade > DATE '2026-07-06'
), progress(sala_id, medicamento_id, n, sold_before) AS (
    SELECT sala_id, medicamento_id, n, 0::BIGINT FROM stock WHERE n = 1
    UNION ALL
    SELECT sala_id, medicamento_id, n + 1, sold_before + least(demand - sold_before, remaining)
    FROM progress JOIN stock USING (sala_id, medicamento_id, n)
)
SELECT sala_id, medicamento_id, lote_id, data_validade, remaining,
       least(demand - sold_before, remaining) AS projected_sold, remaining - projected_sold AS projected_loss
FROM stock
JOIN progress USING (sala_id, medicamento_id, n)
