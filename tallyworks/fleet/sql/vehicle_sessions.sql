-- Each vehicle's spells of reporting without a silence of more than 900 seconds.
-- uses: capture_gaps
SELECT prefixo_veiculo, min(timestamp_captura) AS session_start, max(timestamp_captura) AS session_end,
       count(*) AS captures, count(DISTINCT codigo_linha) AS line_count,
       max(gap_seconds) FILTER (gap_seconds > 900) AS silence_before_seconds
FROM (
    SELECT *,
           count(*) FILTER (gap_seconds > 900) OVER (PARTITION BY prefixo_veiculo ORDER BY timestamp_captura) AS spell
    FROM capture_gaps
)
GROUP BY prefixo_veiculo, spell
