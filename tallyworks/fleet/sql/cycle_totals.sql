-- The size of bronze, silver and gold after cycles on 2026-07-05, on 2026-07-06 and after the last poll.
-- uses: bronze_documents, silver
WITH cycles(cycle, ends) AS (
    VALUES (1, TIMESTAMPTZ '2026-07-05 00:00:00+00'), (2, TIMESTAMPTZ '2026-07-06 00:00:00+00'),
           (3, TIMESTAMPTZ 'infinity')
), kept AS (
    SELECT *, lag(timestamp_captura) OVER (PARTITION BY cycle, prefixo_veiculo ORDER BY timestamp_captura) AS previous
    FROM cycles
    JOIN silver ON ingestion_timestamp_utc < ends
), activity AS (
    SELECT cycle, count(DISTINCT prefixo_veiculo) AS vehicles
    FROM kept
    WHERE codigo_linha IS NOT NULL AND letreiro_linha IS NOT NULL
    GROUP BY cycle, codigo_linha, letreiro_linha, date_trunc('hour', timezone('UTC', timestamp_captura))
), intervals AS (
    SELECT cycle, count(previous) AS gaps
    FROM kept
    WHERE prefixo_veiculo IS NOT NULL AND codigo_linha IS NOT NULL
    GROUP BY cycle, prefixo_veiculo, codigo_linha
)
SELECT cycle,
       (SELECT count(*) FROM bronze_documents WHERE ingestion_timestamp_utc < c.ends) AS bronze_documents,
       (SELECT count(*) FROM kept WHERE cycle = c.cycle) AS silver_rows,
       (SELECT count(DISTINCT data_particao) FROM kept WHERE cycle = c.cycle) AS silver_days,
       (SELECT count(*) FROM activity WHERE cycle = c.cycle) AS activity_rows,
       (SELECT coalesce(sum(vehicles), 0)::BIGINT FROM activity WHERE cycle = c.cycle) AS vehicle_hours,
       (SELECT count(*) FROM intervals WHERE cycle = c.cycle) AS interval_rows,
       (SELECT coalesce(sum(gaps), 0)::BIGINT FROM intervals WHERE cycle = c.cycle) AS gap_count
FROM cycles c
