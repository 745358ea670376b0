WITH s AS (SELECT funcionario_id, count(*) AS n, sum(valor_total) AS v FROM vendas
           WHERE status = 'Concluída' GROUP BY funcionario_id)
SELECT f.id AS funcionario_id, coalesce(s.n, 0) AS total_vendas, coalesce(s.v, 0) AS valor_total_vendas,
       CASE WHEN coalesce(s.n, 0) > 0 THEN CAST(coalesce(s.v, 0) AS DOUBLE) / s.n ELSE 0.0 END AS ticket_medio
FROM funcionarios f LEFT JOIN s ON s.funcionario_id = f.id
