-- All capture gaps of each line, from which its true quantiles can be read.
-- uses: capture_gaps
SELECT codigo_linha, list(gap_seconds) AS gaps
FROM capture_gaps
WHERE gap_seconds IS NOT NULL AND codigo_linha IS NOT NULL
GROUP BY codigo_linha
