-- Per feed and hour, the polls accepted, the new captures and their delay.
-- uses: judged_polls, clean_positions
WITH delivered AS (
    SELECT coleta_id, epoch_us(ingestion_timestamp_utc) - epoch_us(timestamp_captura) AS delay
    FROM clean_positions
    QUALIFY row_number() OVER (
        PARTITION BY prefixo_veiculo, timestamp_captura
        ORDER BY ingestion_timestamp_utc, coleta_id, line_pos, vehicle_pos
    ) = 1
)
SELECT fonte, timezone('UTC', date_trunc('hour', timezone('UTC', ingestion_timestamp_utc))) AS ingest_hour,
       count(DISTINCT coleta_id) AS polls,
       count(DISTINCT coleta_id) FILTER (reason IS NULL) AS accepted_polls,
       count(delay) AS new_captures,
       count(*) FILTER (delay > 300e6) AS late_captures,
       avg(delay) / 1e6 AS mean_delay_seconds,
       max(delay) / 1e6 AS max_delay_seconds
FROM judged_polls
LEFT JOIN delivered USING (coleta_id)
GROUP BY 1, 2
