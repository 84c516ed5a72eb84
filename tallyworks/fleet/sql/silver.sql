-- The first complete report of every capture.
-- uses: clean_positions
SELECT * EXCLUDE (coleta_id, line_pos, vehicle_pos), timezone('UTC', timestamp_captura)::DATE AS data_particao
FROM clean_positions
QUALIFY row_number() OVER (
    PARTITION BY prefixo_veiculo, timestamp_captura ORDER BY ingestion_timestamp_utc, coleta_id, line_pos, vehicle_pos
) = 1
