-- One typed row per listed vehicle.
-- uses: judged_polls
WITH lines AS (
    SELECT coleta_id, ingestion_timestamp_utc, hr, unnest(items) AS line, generate_subscripts(items, 1) - 1 AS line_pos
    FROM (SELECT *, body ->> 'hr' AS hr, json_extract(body, '$.l[*]') AS items FROM judged_polls)
), vehicles AS (
    SELECT * EXCLUDE (line, items), unnest(items) AS vehicle, generate_subscripts(items, 1) - 1 AS vehicle_pos
    FROM (
        SELECT *, line ->> 'c' AS c, line ->> 'cl' AS cl, line ->> 'sl' AS sl, line ->> 'qv' AS qv,
               json_extract(line, '$.vs[*]') AS items
        FROM lines
    )
)
SELECT coleta_id, line_pos::INTEGER AS line_pos, vehicle_pos::INTEGER AS vehicle_pos, ingestion_timestamp_utc,
       hr AS hora_referencia_api,
       TRY_CAST(regexp_extract(cl, '^([+-]?\d+)(\.0*)?$', 1) AS BIGINT) AS codigo_linha,
       c AS letreiro_linha,
       TRY_CAST(regexp_extract(sl, '^([+-]?\d+)(\.0*)?$', 1) AS BIGINT) AS sentido,
       TRY_CAST(regexp_extract(qv, '^([+-]?\d+)(\.0*)?$', 1) AS BIGINT) AS qtd_veiculos_linha,
       vehicle ->> 'p' AS prefixo_veiculo,
       TRY_CAST(vehicle ->> 'a' AS BOOLEAN) AS acessivel,
       TRY_CAST(
           CASE WHEN regexp_full_match(ta, '\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?') THEN ta || 'Z'
                WHEN regexp_full_match(ta, '\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)') THEN ta END
           AS TIMESTAMPTZ
       ) AS timestamp_captura,
       CASE WHEN isfinite(py) THEN py END AS latitude,
       CASE WHEN isfinite(px) THEN px END AS longitude
FROM (
    SELECT *, vehicle ->> 'ta' AS ta,
           TRY_CAST(vehicle ->> 'py' AS DOUBLE) AS py, TRY_CAST(vehicle ->> 'px' AS DOUBLE) AS px
    FROM vehicles
)
