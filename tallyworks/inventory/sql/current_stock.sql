-- Every ledger row of a series' latest week whose ids are known, once per limit of that month.
-- uses: lot_dimension
WITH latest AS (
    SELECT *
    FROM estoque_movimentacao_semanal
    QUALIFY semana_referencia = max(semana_referencia) OVER (PARTITION BY sala_id, medicamento_id)
)
SELECT m.sala_id, m.medicamento_id, lote_id, semana_referencia, saldo_inicial, entradas, saidas, saldo_final,
       limite_inferior
FROM latest m
LEFT JOIN limites_mensais_simples l
       ON l.sala_id = m.sala_id
      AND l.medicamento_id = m.medicamento_id
      AND date_trunc('month', l.mes_referencia) = date_trunc('month', m.semana_referencia)
WHERE m.sala_id IN (SELECT sala_id FROM salas_estoque)
  AND m.medicamento_id IN (SELECT medicamento_id FROM medicamentos)
  AND lote_id IN (SELECT lote_id FROM lot_dimension)
