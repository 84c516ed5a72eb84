-- The five vehicle and line pairs with the shortest mean interval.
-- uses: update_intervals
SELECT row_number() OVER (ORDER BY intervalo_medio_segundos NULLS LAST, prefixo_veiculo, codigo_linha)::INTEGER
           AS position, *
FROM update_intervals
QUALIFY position <= 5
