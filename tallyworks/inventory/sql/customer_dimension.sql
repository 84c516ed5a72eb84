-- The customer dimension after loads on 2026-06-01 and 2026-07-06, without its surrogate key.
SELECT cliente_id, nome, tipo_cliente, cidade, uf, sala_id_principal,
       CASE WHEN createdt >= TIMESTAMP '2026-06-01' THEN TIMESTAMP '2026-07-06' ELSE TIMESTAMP '2026-06-01' END
           AS createdtm,
       CASE WHEN createdt >= TIMESTAMP '2026-06-01' THEN NULL ELSE TIMESTAMP '2026-07-06' END AS changedtm
FROM clientes
