-- One ledger row with known ids per series, lot and week, with the limits of its month.
-- uses: lot_dimension
WITH moves AS (
    SELECT *, date_trunc('month', semana_referencia)::DATE AS mes_referencia
    FROM estoque_movimentacao_semanal
    WHERE semana_referencia IS NOT NULL
      AND sala_id IN (SELECT sala_id FROM salas_estoque)
      AND medicamento_id IN (SELECT medicamento_id FROM medicamentos)
      AND lote_id IN (SELECT lote_id FROM lot_dimension)
    QUALIFY row_number() OVER (
        PARTITION BY sala_id, medicamento_id, lote_id, semana_referencia
        ORDER BY saldo_final NULLS LAST, saidas NULLS LAST, entradas NULLS LAST, saldo_inicial NULLS LAST,
                 valor_venda_unitario NULLS LAST, ruptura_estoque NULLS LAST
    ) = 1
), limits AS (
    SELECT *
    FROM limites_mensais_simples
    QUALIFY row_number() OVER (
        PARTITION BY sala_id, medicamento_id, mes_referencia
        ORDER BY limite_inferior NULLS LAST, limite_superior NULLS LAST
    ) = 1
)
SELECT sala_id, medicamento_id, lote_id, semana_referencia, saldo_inicial, entradas, saidas, saldo_final,
       ruptura_estoque, valor_venda_unitario, limite_inferior, limite_superior
FROM moves
LEFT JOIN limits USING (sala_id, medicamento_id, mes_referencia)
