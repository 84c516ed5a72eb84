-- Every capture with the time since the same vehicle's previous one.
-- uses: silver
SELECT prefixo_veiculo, timestamp_captura, codigo_linha,
       lag(timestamp_captura) OVER (PARTITION BY prefixo_veiculo ORDER BY timestamp_captura) AS previous_capture,
       (epoch_us(timestamp_captura) - epoch_us(previous_capture)) / 1e6 AS gap_seconds
FROM silver
WHERE prefixo_veiculo IS NOT NULL
