-- The dates found in the ledger, with their calendar attributes.
SELECT row_number() OVER (ORDER BY d) AS tempo_key,
       d AS semana_referencia,
       year(d)::SMALLINT AS ano,
       quarter(d)::SMALLINT AS trimestre,
       month(d)::SMALLINT AS mes,
       rpad(monthname(d), 9, ' ') AS mes_nome,
       weekofyear(d)::SMALLINT AS semana_numero,
       d - dayofweek(d)::INTEGER AS dia_inicio_semana,
       d - dayofweek(d)::INTEGER + 6 AS dia_fim_semana,
       TIMESTAMP '2026-07-06' AS createdt,
       TIMESTAMP '2026-07-06' AS changedtm
FROM (SELECT DISTINCT semana_referencia AS d FROM estoque_movimentacao_semanal WHERE semana_referencia IS NOT NULL)
