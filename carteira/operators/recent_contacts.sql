WITH top AS (SELECT * FROM (SELECT DISTINCT * FROM contatos) k ORDER BY data_contato DESC NULLS FIRST, id DESC LIMIT 200)
SELECT top.*, c.nome AS cliente_nome, f.nome AS funcionario_nome
FROM top LEFT JOIN clientes c ON c.id = top.cliente_id LEFT JOIN funcionarios f ON f.id = top.funcionario_id
