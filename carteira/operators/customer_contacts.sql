SELECT k.*, c.nome AS cliente_nome, f.nome AS funcionario_nome
FROM (SELECT DISTINCT * FROM contatos) k JOIN clientes c ON c.id = k.cliente_id LEFT JOIN funcionarios f ON f.id = k.funcionario_id
