-- Each request's normalised case number and court.
WITH numbers AS (
    SELECT pedido_id, nullif(regexp_extract(regexp_replace(numero, '[^0-9]', '', 'g'), '^[0-9]{20}$'), '') AS digits,
           digits[14] AS branch, digits[15:16]::INTEGER AS court
    FROM pedidos_cadastro
)
SELECT pedido_id, digits AS numero_processo,
       CASE WHEN branch = '3' THEN 'stj'
            WHEN branch = '4' AND court BETWEEN 1 AND 6 THEN 'trf' || court
            WHEN branch = '5' AND court BETWEEN 1 AND 24 THEN 'trt' || court
            -- The states in the order in which their courts are numbered.
            WHEN branch = '8' AND court BETWEEN 1 AND 27 THEN 'tj' || string_split(
                'ac al ap am ba ce dft es go ma mt ms mg pa pb pr pe pi rj rn rs ro rr sc se sp to', ' '
            )[court] END AS tribunal_alias,
       CASE WHEN digits IS NULL THEN 'bad_length' WHEN tribunal_alias IS NULL THEN 'unknown_court'
            ELSE 'ok' END AS outcome
FROM numbers
