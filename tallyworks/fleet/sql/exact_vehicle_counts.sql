-- The true distinct vehicles per line and day, per line, per day and overall.
-- uses: silver
SELECT ['line_day', 'line', 'day', 'all'][grouping(codigo_linha, data_particao) + 1] AS grain,
       codigo_linha, data_particao, count(*) AS captures, count(DISTINCT prefixo_veiculo) AS vehicles
FROM silver
WHERE prefixo_veiculo IS NOT NULL AND codigo_linha IS NOT NULL
GROUP BY CUBE (codigo_linha, data_particao)
