-- Weekly balances recomputed from the flows, one week after the other.
-- uses: weekly_stock
WITH RECURSIVE weeks AS MATERIALIZED (
    SELECT sala_id, medicamento_id, semana_referencia,
           coalesce(max(saldo_inicial), 0)::BIGINT AS recorded,
           coalesce(sum(entradas), 0)::BIGINT AS inflow,
           coalesce(sum(saidas), 0)::BIGINT AS demand,
           row_number() OVER (PARTITION BY sala_id, medicamento_id ORDER BY semana_referencia) AS n
    FROM weekly_stock
    GROUP BY sala_id, medicamento_id, semana_referencia
), openings(sala_id, medicamento_id, n, opening) AS (
    SELECT sala_id, medicamento_id, n, recorded FROM weeks WHERE n = 1
    UNION ALL
    SELECT sala_id, medicamento_id, n + 1, greatest(opening + inflow - demand, 0)
    FROM openings JOIN weeks USING (sala_id, medicamento_id, n)
)
SELECT sala_id, medicamento_id, semana_referencia, opening AS saldo_inicial, inflow AS entradas, demand,
       least(demand, opening + inflow) AS saidas, demand - saidas AS unmet_demand,
       opening + inflow - saidas AS saldo_final, saldo_final = 0 AS ruptura_estoque
FROM weeks
JOIN openings USING (sala_id, medicamento_id, n)
