WITH s AS (SELECT funcionario_id, count(*) AS n, sum(valor_total) AS v FROM vendas
           WHERE status IS NOT NULL AND status <> 'Cancelada' GROUP BY funcionario_id)
SELECT f.id, f.nome, coalesce(s.n, 0) AS total_vendas, coalesce(s.v, 0) AS valor_total
FROM funcionarios f LEFT JOIN s ON s.funcionario_id = f.id WHERE f.ativo
