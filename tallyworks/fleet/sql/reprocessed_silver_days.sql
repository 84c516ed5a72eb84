-- The days of a silver that was loaded on 2026-07-05 at noon and whose 2026-07-05 was later rebuilt.
-- uses: silver
SELECT data_particao, count(*) AS row_count, count(DISTINCT prefixo_veiculo) AS vehicles,
       min(timestamp_captura) AS first_capture, max(timestamp_captura) AS last_capture,
       max(ingestion_timestamp_utc) AS last_ingestion
FROM silver
WHERE data_particao = DATE '2026-07-05' OR ingestion_timestamp_utc < TIMESTAMPTZ '2026-07-05 12:00:00+00'
GROUP BY data_particao
