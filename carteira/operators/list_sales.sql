SELECT v.*, c.nome AS cliente_nome, f.nome AS funcionario_nome
FROM vendas v LEFT JOIN clientes c ON c.id = v.cliente_id LEFT JOIN funcionarios f ON f.id = v.funcionario_id
WHERE v.funcionario_id = 3 AND v.status = 'Concluída'
  AND v.data_venda >= TIMESTAMP '2026-01-01 00:00:00' AND v.data_venda <= TIMESTAMP '2026-03-31 23:59:59'
