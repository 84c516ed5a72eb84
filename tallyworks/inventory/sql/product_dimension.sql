-- The product dimension after loads on 2026-06-01 and 2026-07-06, without its surrogate key.
WITH exports AS (
    SELECT *, coalesce(createdt < TIMESTAMP '2026-06-01', true) AS early
    FROM medicamentos
    WHERE medicamento_id IS NOT NULL
)
SELECT medicamento_id, nome, categoria, fabricante, principio_ativo, preco_unitario, validade_dias_padrao,
       armazenamento_refrigerado,
       CASE WHEN bool_or(early) OVER product THEN TIMESTAMP '2026-06-01' ELSE TIMESTAMP '2026-07-06' END AS createdtm,
       CASE WHEN bool_or(early) OVER product AND NOT early THEN TIMESTAMP '2026-07-06' END AS changedtm
FROM exports
WINDOW product AS (PARTITION BY medicamento_id)
QUALIFY row_number() OVER (
    PARTITION BY medicamento_id
    ORDER BY createdt DESC NULLS LAST, nome DESC NULLS LAST, categoria DESC NULLS LAST, fabricante DESC NULLS LAST,
             principio_ativo DESC NULLS LAST, preco_unitario DESC NULLS LAST, validade_dias_padrao DESC NULLS LAST,
             armazenamento_refrigerado DESC NULLS LAST
) = 1
