-- The customer of each valid request, without the ids that are newly given out.
-- uses: decoded_requests
WITH named AS (
    SELECT pedido_id, regexp_replace(nome_cliente, '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g') AS nome
    FROM pedidos_cadastro
    JOIN decoded_requests USING (pedido_id)
    WHERE outcome = 'ok' AND nome_cliente IS NOT NULL
)
SELECT pedido_id, nome, known_cliente_id,
       known_cliente_id IS NULL AND pedido_id = min(pedido_id) OVER (PARTITION BY nome) AS created
FROM named
LEFT JOIN (SELECT nome, min(cliente_id) AS known_cliente_id FROM clientes GROUP BY nome) USING (nome)
