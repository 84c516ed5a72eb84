-- Products ranked by sales value and classed by the share of those above them.
-- uses: weekly_stock
WITH sales AS (
    SELECT medicamento_id, coalesce(sum(saidas::DECIMAL(20, 0) * valor_venda_unitario), 0)::DECIMAL(38, 2) AS revenue
    FROM weekly_stock
    GROUP BY medicamento_id
), ranked AS (
    SELECT *, row_number() OVER best_first AS place,
           sum(revenue) OVER best_first AS so_far, sum(revenue) OVER () AS overall
    FROM sales
    WINDOW best_first AS (ORDER BY revenue DESC, medicamento_id)
)
SELECT medicamento_id, revenue, place AS position,
       CASE WHEN overall > 0 THEN revenue::DOUBLE / overall::DOUBLE END AS share,
       CASE WHEN overall > 0 THEN so_far::DOUBLE / overall::DOUBLE END AS cumulative_share,
       CASE WHEN overall <= 0 THEN 'C'
            WHEN (so_far - revenue) * 100 < overall * 80 THEN 'A'
            WHEN (so_far - revenue) * 100 < overall * 95 THEN 'B'
            ELSE 'C' END AS abc_class
FROM ranked
