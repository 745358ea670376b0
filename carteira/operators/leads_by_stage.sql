SELECT l.estagio, CAST(row_number() OVER (PARTITION BY l.estagio ORDER BY l.data_criacao DESC NULLS FIRST, l.id DESC) AS INTEGER) AS posicao,
       l.id, l.titulo, l.valor, l.probabilidade, c.nome AS cliente_nome, f.nome AS responsavel_nome
FROM leads l LEFT JOIN clientes c ON c.id = l.cliente_id LEFT JOIN funcionarios f ON f.id = l.responsavel_id
