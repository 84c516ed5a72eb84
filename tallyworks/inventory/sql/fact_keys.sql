-- Gapless keys of the weekly fact, issued in two loads.
-- uses: weekly_stock
SELECT sala_id, medicamento_id, lote_id, semana_referencia,
       row_number() OVER (ORDER BY load_number, sala_id, medicamento_id, lote_id, semana_referencia) AS fact_key,
       load_number
FROM (SELECT *, CASE WHEN semana_referencia <= DATE '2026-04-06' THEN 1 ELSE 2 END AS load_number FROM weekly_stock)
