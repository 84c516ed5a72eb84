-- Mean seconds between captures per vehicle and line.
-- uses: capture_gaps
SELECT prefixo_veiculo, codigo_linha,
       sum(epoch_us(timestamp_captura) - epoch_us(previous_capture)) / count(gap_seconds) / 1e6
           AS intervalo_medio_segundos,
       count(gap_seconds) AS qtd_intervalos_calculados,
       count(gap_seconds) + 1 AS qtd_capturas_total
FROM capture_gaps
WHERE codigo_linha IS NOT NULL
GROUP BY prefixo_veiculo, codigo_linha
