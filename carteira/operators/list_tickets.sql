SELECT t.*, c.nome AS cliente_nome, f.nome AS funcionario_nome
FROM tickets t LEFT JOIN clientes c ON c.id = t.cliente_id LEFT JOIN funcionarios f ON f.id = t.funcionario_id
WHERE t.status = 'Aberto'
