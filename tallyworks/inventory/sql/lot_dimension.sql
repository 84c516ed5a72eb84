-- The lots whose rows agree, without their surrogate key.
SELECT *, TIMESTAMP '2026-07-06' AS createdt, TIMESTAMP '2026-07-06' AS changedtm
FROM (SELECT DISTINCT lote_id, data_fabricacao, data_validade, quantidade_inicial FROM lotes WHERE lote_id IS NOT NULL)
QUALIFY count(*) OVER (PARTITION BY lote_id) = 1
