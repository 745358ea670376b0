WITH s AS (SELECT funcionario_id, count(*) AS n, sum(valor_total) AS v FROM vendas
           WHERE status = 'Concluída' AND data_venda >= TIMESTAMP '2026-03-01 00:00:00' AND data_venda < TIMESTAMP '2026-04-01 00:00:00' GROUP BY funcionario_id)
SELECT f.id, f.nome, f.cargo, f.foto_url, coalesce(s.n, 0) AS total_vendas, coalesce(s.v, 0) AS valor_total_vendas
FROM funcionarios f LEFT JOIN s ON s.funcionario_id = f.id WHERE f.ativo
ORDER BY valor_total_vendas DESC, f.id LIMIT 1
