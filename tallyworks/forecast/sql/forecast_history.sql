-- The outflows that a run on 2026-07-06 learns from.
-- uses: weekly_stock
SELECT sala_id, medicamento_id, semana_referencia, lote_id, saidas
FROM weekly_stock
WHERE semana_referencia BETWEEN DATE '2023-01-01' AND DATE '2026-04-06'
