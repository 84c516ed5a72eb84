-- How often the raw tables break each rule of the warehouse.
WITH on_rows(table_name, rule, columns, counts) AS (
    SELECT 'salas_estoque', 'not_null', ['sala_id'], [count(*) - count(sala_id)] FROM salas_estoque
    UNION ALL
    SELECT 'medicamentos', 'not_null', ['medicamento_id'], [count(*) - count(medicamento_id)] FROM medicamentos
    UNION ALL
    SELECT 'lotes', 'not_null', ['lote_id'], [count(*) - count(lote_id)] FROM lotes
    UNION ALL
    SELECT 'estoque_movimentacao_semanal', 'not_null',
           ['sala_id', 'medicamento_id', 'lote_id', 'semana_referencia', 'saldo_final'],
           [count(*) - count(sala_id), count(*) - count(medicamento_id), count(*) - count(lote_id),
            count(*) - count(semana_referencia), count(*) - count(saldo_final)]
    FROM estoque_movimentacao_semanal
    UNION ALL
    SELECT 'salas_estoque', 'max_length', ['nome', 'regiao', 'cidade', 'uf'],
           [count(*) FILTER (length(nome) > 150), count(*) FILTER (length(regiao) > 100),
            count(*) FILTER (length(cidade) > 150), count(*) FILTER (length(uf) > 2)]
    FROM salas_estoque
    UNION ALL
    SELECT 'medicamentos', 'max_length', ['nome', 'categoria', 'fabricante', 'principio_ativo'],
           [count(*) FILTER (length(nome) > 255), count(*) FILTER (length(categoria) > 100),
            count(*) FILTER (length(fabricante) > 150), count(*) FILTER (length(principio_ativo) > 255)]
    FROM medicamentos
)
SELECT table_name, unnest(columns) AS column_name, rule, unnest(counts) AS violations FROM on_rows
UNION ALL
SELECT 'salas_estoque', 'sala_id', 'unique', count(*)
FROM (SELECT 1 FROM salas_estoque GROUP BY sala_id HAVING count(sala_id) > 1)
UNION ALL
SELECT 'medicamentos', 'medicamento_id', 'unique', count(*)
FROM (SELECT 1 FROM medicamentos GROUP BY medicamento_id HAVING count(medicamento_id) > 1)
UNION ALL
SELECT 'lotes', 'lote_id', 'unique', count(*)
FROM (SELECT 1 FROM lotes GROUP BY lote_id HAVING count(lote_id) > 1)
UNION ALL
SELECT 'estoque_movimentacao_semanal', 'sala_id,medicamento_id,lote_id,semana_referencia', 'unique', count(*)
FROM (
    SELECT 1
    FROM estoque_movimentacao_semanal
    WHERE sala_id IS NOT NULL AND medicamento_id IS NOT NULL AND lote_id IS NOT NULL AND semana_referencia IS NOT NULL
    GROUP BY sala_id, medicamento_id, lote_id, semana_referencia
    HAVING count(*) > 1
)
