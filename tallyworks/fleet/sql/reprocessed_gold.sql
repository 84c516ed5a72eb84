-- Both gold tables over a silver that lacked the polls of 2026-07-05 until that capture day was rebuilt.
-- uses: clean_positions
WITH kept AS (
    SELECT *
    FROM clean_positions
    WHERE timezone('UTC', timestamp_captura)::DATE = DATE '2026-07-05'
       OR timezone('UTC', ingestion_timestamp_utc)::DATE <> DATE '2026-07-05'
    QUALIFY row_number() OVER (
        PARTITION BY prefixo_veiculo, timestamp_captura
        ORDER BY ingestion_timestamp_utc, coleta_id, line_pos, vehicle_pos
    ) = 1
), gaps AS (
    SELECT *, epoch_us(timestamp_captura)
              - lag(epoch_us(timestamp_captura)) OVER (PARTITION BY prefixo_veiculo ORDER BY timestamp_captura) AS gap
    FROM kept
    WHERE prefixo_veiculo IS NOT NULL
)
SELECT 'veiculos_ativos_por_linha_hora' AS table_name, codigo_linha, letreiro_linha,
       timezone('UTC', date_trunc('hour', timezone('UTC', timestamp_captura))) AS data_hora,
       NULL AS prefixo_veiculo, count(DISTINCT kept.prefixo_veiculo) AS qtd_veiculos_ativos,
       NULL AS intervalo_medio_segundos, NULL AS qtd_intervalos_calculados, NULL AS qtd_capturas_total
FROM kept
WHERE codigo_linha IS NOT NULL AND letreiro_linha IS NOT NULL
GROUP BY 2, 3, 4
UNION ALL
SELECT 'intervalo_atualizacao_por_veiculo', codigo_linha, NULL, NULL, prefixo_veiculo, NULL,
       sum(gap) / count(gap) / 1e6, count(gap), count(gap) + 1
FROM gaps
WHERE codigo_linha IS NOT NULL
GROUP BY codigo_linha, prefixo_veiculo
