-- The ledger rows that the weekly fact leaves out, with the first reason that applies.
-- uses: lot_dimension
SELECT *
FROM (
    SELECT sala_id, medicamento_id, lote_id, semana_referencia, saidas, saldo_final,
           CASE WHEN sala_id IS NULL OR medicamento_id IS NULL OR lote_id IS NULL OR semana_referencia IS NULL
                    THEN 'null_key'
                WHEN NOT EXISTS (FROM salas_estoque r WHERE r.sala_id = m.sala_id) THEN 'unknown_room'
                WHEN NOT EXISTS (FROM medicamentos p WHERE p.medicamento_id = m.medicamento_id) THEN 'unknown_product'
                WHEN NOT EXISTS (FROM lotes l WHERE l.lote_id = m.lote_id) THEN 'unknown_lot'
                WHEN NOT EXISTS (FROM lot_dimension l WHERE l.lote_id = m.lote_id) THEN 'conflicting_lot' END AS reason
    FROM estoque_movimentacao_semanal m
)
WHERE reason IS NOT NULL
