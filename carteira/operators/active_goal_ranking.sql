SELECT g.*, CAST(row_number() OVER (ORDER BY percentual DESC NULLS LAST, id) AS INTEGER) AS posicao
FROM (SELECT m.*, f.nome AS funcionario_nome, CASE WHEN m.valor_meta > 0 THEN CASE WHEN m.valor_alcancado IS NULL THEN NULL ELSE sign(CAST(m.valor_alcancado * 100 AS BIGINT)) * ((2000 * abs(CAST(m.valor_alcancado * 100 AS BIGINT)) + CAST(m.valor_meta * 100 AS BIGINT)) // (2 * CAST(m.valor_meta * 100 AS BIGINT))) / 10.0 END ELSE 0.0 END AS percentual
  FROM metas m LEFT JOIN funcionarios f ON f.id = m.funcionario_id) g WHERE status = 'Ativa'
