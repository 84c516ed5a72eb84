-- Alerts and series per level, most frequent first.
-- uses: stock_alerts
SELECT nivel_alerta, count(*) AS qtd, count(DISTINCT (sala_id, medicamento_id)) AS series_count,
       row_number() OVER (ORDER BY count(*) DESC, nivel_alerta)::INTEGER AS position
FROM stock_alerts
GROUP BY nivel_alerta
