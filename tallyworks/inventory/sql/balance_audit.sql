-- Fact rows whose balances do not add up, do not carry over, or contradict the stock-out flag.
-- uses: weekly_stock
SELECT sala_id, medicamento_id, lote_id, semana_referencia,
       saldo_final - (saldo_inicial::BIGINT + entradas - saidas) AS sum_error,
       saldo_inicial::BIGINT
           - lag(saldo_final) OVER (PARTITION BY sala_id, medicamento_id ORDER BY semana_referencia, lote_id)
           AS carry_error,
       coalesce(ruptura_estoque <> (saldo_final = 0), false) AS flag_wrong
FROM weekly_stock
QUALIFY sum_error <> 0 OR carry_error <> 0 OR flag_wrong
