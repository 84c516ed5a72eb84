-- Distinct vehicles per line, sign and UTC hour.
-- uses: silver
SELECT codigo_linha, letreiro_linha,
       timezone('UTC', date_trunc('hour', timezone('UTC', timestamp_captura))) AS data_hora,
       count(DISTINCT prefixo_veiculo) AS qtd_veiculos_ativos
FROM silver
WHERE codigo_linha IS NOT NULL AND letreiro_linha IS NOT NULL
GROUP BY 1, 2, 3
