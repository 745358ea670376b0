WITH g AS (SELECT m.*, f.nome AS funcionario_nome, CASE WHEN m.valor_meta > 0 THEN CASE WHEN m.valor_alcancado IS NULL THEN NULL ELSE sign(CAST(m.valor_alcancado * 100 AS BIGINT)) * ((2000 * abs(CAST(m.valor_alcancado * 100 AS BIGINT)) + CAST(m.valor_meta * 100 AS BIGINT)) // (2 * CAST(m.valor_meta * 100 AS BIGINT))) / 10.0 END ELSE 0.0 END AS percentual
  FROM metas m LEFT JOIN funcionarios f ON f.id = m.funcionario_id),
s AS (SELECT g.id, count(v.id) AS n, sum(v.valor_total) AS v FROM metas g JOIN vendas v
        ON v.funcionario_id = g.funcionario_id AND v.status = 'Concluída'
       AND v.data_venda >= CAST(g.data_inicio AS TIMESTAMP) AND v.data_venda <= CAST(g.data_fim AS TIMESTAMP)
      WHERE g.tipo = 'Vendas' GROUP BY g.id)
SELECT g.id, g.funcionario_id, g.tipo, g.funcionario_nome, g.percentual,
       CASE WHEN g.tipo = 'Vendas' THEN coalesce(s.n, 0) END AS total_vendas,
       CASE WHEN g.tipo = 'Vendas' THEN coalesce(s.v, 0) END AS valor_total
FROM g LEFT JOIN s ON s.id = g.id
