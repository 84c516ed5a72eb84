-- Row count and control total of each table of the star schema.
-- uses: room_dimension, product_dimension, lot_dimension, time_dimension, weekly_stock, current_stock, stock_alerts
SELECT table_name, row_count, coalesce(amount, 0)::DECIMAL(38, 4) AS control_total, 0::BIGINT AS orphan_rows
FROM (
    SELECT 'dim_sala', count(*), sum(capacidade_m3::DECIMAL(38, 4)) FROM room_dimension
    UNION ALL SELECT 'dim_medicamento', count(*), sum(preco_unitario::DECIMAL(38, 4)) FROM product_dimension
    UNION ALL SELECT 'dim_lote', count(*), sum(quantidade_inicial::DECIMAL(38, 4)) FROM lot_dimension
    UNION ALL SELECT 'dim_tempo', count(*), sum(semana_numero::DECIMAL(38, 4)) FROM time_dimension
    UNION ALL SELECT 'fact_estoque_semanal', count(*), sum(saidas::DECIMAL(38, 4)) FROM weekly_stock
    UNION ALL SELECT 'fact_estoque_atual', count(*), sum(saldo_final::DECIMAL(38, 4)) FROM current_stock
    UNION ALL SELECT 'fact_alerta_estoque', count(*), sum(dias_cobertura::DECIMAL(38, 4)) FROM stock_alerts
) totals(table_name, row_count, amount)
