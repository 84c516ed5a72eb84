-- Each case's area of law, by keywords in its class name.
-- uses: refreshed_registry
SELECT id, classe_nome,
       CASE WHEN regexp_matches(lower(classe_nome), 'penal|criminal') THEN 'CRIMINAL'
            WHEN regexp_matches(lower(classe_nome), 'trabalh') THEN 'TRABALHISTA'
            WHEN regexp_matches(lower(classe_nome), 'fiscal|tribut') THEN 'TRIBUTARIA'
            WHEN regexp_matches(lower(classe_nome), 'família|alimentos') THEN 'FAMILIA'
            WHEN regexp_matches(lower(classe_nome), 'previdenci') THEN 'PREVIDENCIARIA'
            WHEN regexp_matches(lower(classe_nome), 'cível') THEN 'CIVEL'
            ELSE 'OTHER' END AS area
FROM refreshed_registry
