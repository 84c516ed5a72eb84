-- The ledger rows that bring each series up to 2026-08-31, worked out one week after the other.
-- uses: series_balance, product_dimension
WITH RECURSIVE flows AS (
    SELECT sala_id, medicamento_id, semana_referencia, sum(entradas)::BIGINT AS inflow, sum(demanda)::BIGINT AS demand
    FROM fluxos_semanais
    GROUP BY ALL
), booked(sala_id, medicamento_id, week, opening, inflow, closing) AS (
    SELECT sala_id, medicamento_id, last_week, NULL::BIGINT, NULL::BIGINT, coalesce(saldo_final, 0)::BIGINT
    FROM series_balance
    UNION ALL
    SELECT b.sala_id, b.medicamento_id, b.week + 7, b.closing, coalesce(f.inflow, 0),
           greatest(b.closing + coalesce(f.inflow, 0) - coalesce(f.demand, 0), 0)
    FROM booked b
    LEFT JOIN flows f
           ON f.sala_id = b.sala_id AND f.medicamento_id = b.medicamento_id AND f.semana_referencia = b.week + 7
    WHERE b.week + 7 <= DATE '2026-08-31'
)
SELECT sala_id, medicamento_id, week AS semana_referencia,
       isoyear(week)::INTEGER AS ano, weekofyear(week)::INTEGER AS semana_numero,
       opening AS saldo_inicial, inflow AS entradas, opening + inflow - closing AS saidas, closing AS saldo_final,
       closing = 0 AS ruptura_estoque, lote_id, preco_unitario AS valor_venda_unitario
FROM booked
JOIN lotes USING (sala_id, medicamento_id)
LEFT JOIN product_dimension USING (medicamento_id)
WHERE opening IS NOT NULL AND lote_id IS NOT NULL AND data_validade IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY sala_id, medicamento_id, week
    ORDER BY data_validade < week, abs(data_validade - week),
             CASE WHEN data_validade < week THEN -lote_id ELSE lote_id END
) = 1
