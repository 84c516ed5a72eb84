-- Legs, jumps, distance, time and mean speed per line and UTC hour.
-- uses: silver
WITH fixes AS (
    SELECT *, radians(latitude) AS phi, radians(longitude) AS lam
    FROM silver
    WHERE prefixo_veiculo IS NOT NULL AND abs(latitude) <= 90 AND abs(longitude) <= 180
), legs AS (
    SELECT b.codigo_linha, timezone('UTC', date_trunc('hour', timezone('UTC', b.timestamp_captura))) AS data_hora,
           (epoch_us(b.timestamp_captura) - epoch_us(a.timestamp_captura)) / 1e6 AS duration,
           sin((b.phi - a.phi) / 2) ** 2 + cos(a.phi) * cos(b.phi) * sin((b.lam - a.lam) / 2) ** 2 AS chord,
           2 * 6371 * asin(sqrt(least(chord, 1))) AS km, km / duration * 3600 > 120 AS jump
    FROM fixes b
    ASOF JOIN fixes a ON a.prefixo_veiculo = b.prefixo_veiculo AND a.timestamp_captura < b.timestamp_captura
    WHERE a.codigo_linha = b.codigo_linha
)
SELECT codigo_linha, data_hora, count(*) FILTER (NOT jump) AS legs, count(*) FILTER (jump) AS jumps,
       coalesce(sum(km) FILTER (NOT jump), 0) AS distance_km,
       coalesce(sum(duration) FILTER (NOT jump), 0) AS travel_seconds,
       distance_km / nullif(travel_seconds, 0) * 3600 AS mean_speed_kmh
FROM legs
WHERE duration <= 900
GROUP BY codigo_linha, data_hora
