-- The room dimension after loads on 2026-06-01 and 2026-07-06, without its surrogate key.
WITH exports AS (
    SELECT *, coalesce(createdt < TIMESTAMP '2026-06-01', true) AS early
    FROM salas_estoque
    WHERE sala_id IS NOT NULL
)
SELECT sala_id, nome, regiao, cidade, uf, capacidade_m3,
       CASE WHEN bool_or(early) OVER room THEN TIMESTAMP '2026-06-01' ELSE TIMESTAMP '2026-07-06' END AS createdtm,
       CASE WHEN bool_or(early) OVER room AND NOT early THEN TIMESTAMP '2026-07-06' END AS changedtm
FROM exports
WINDOW room AS (PARTITION BY sala_id)
QUALIFY row_number() OVER (
    PARTITION BY sala_id
    ORDER BY createdt DESC NULLS LAST, nome DESC NULLS LAST, regiao DESC NULLS LAST, cidade DESC NULLS LAST,
             uf DESC NULLS LAST, capacidade_m3 DESC NULLS LAST
) = 1
