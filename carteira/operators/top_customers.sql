WITH j AS (SELECT cliente_id, count(*) AS n, sum(valor_total) AS v FROM servicos GROUP BY cliente_id)
SELECT c.nome, CAST(coalesce(sum(j.n), 0) AS BIGINT) AS total_servicos, coalesce(sum(j.v), 0) AS valor_total
FROM clientes c LEFT JOIN j ON j.cliente_id = c.id GROUP BY c.nome
ORDER BY valor_total DESC, c.nome LIMIT 10
