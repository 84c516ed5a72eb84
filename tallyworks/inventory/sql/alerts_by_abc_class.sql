-- Alerts and stock value per region, ABC class and level.
-- uses: stock_alerts, abc_curve, room_dimension, product_dimension
SELECT regiao, abc_class, nivel_alerta, count(*) AS alert_rows,
       count(DISTINCT (sala_id, medicamento_id)) AS series_count,
       coalesce(sum(saldo_atual::DECIMAL(20, 0) * preco_unitario), 0)::DECIMAL(38, 2) AS stock_value
FROM stock_alerts
JOIN room_dimension USING (sala_id)
JOIN product_dimension USING (medicamento_id)
LEFT JOIN abc_curve USING (medicamento_id)
GROUP BY regiao, abc_class, nivel_alerta
