SELECT l.*, c.nome AS cliente_nome, f.nome AS responsavel_nome
FROM leads l LEFT JOIN clientes c ON c.id = l.cliente_id LEFT JOIN funcionarios f ON f.id = l.responsavel_id
