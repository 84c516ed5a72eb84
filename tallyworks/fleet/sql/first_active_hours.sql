-- The first five hourly vehicle counts, by hour and line.
-- uses: active_vehicles
SELECT row_number() OVER (ORDER BY data_hora, codigo_linha, letreiro_linha)::INTEGER AS position, *
FROM active_vehicles
QUALIFY position <= 5
