-- The requests that register nothing, with the first reason that applies.
-- uses: decoded_requests
SELECT pedido_id, numero, nome_cliente, CASE WHEN outcome = 'ok' THEN 'no_customer' ELSE outcome END AS reason
FROM pedidos_cadastro
JOIN decoded_requests USING (pedido_id)
WHERE outcome <> 'ok' OR nome_cliente IS NULL
