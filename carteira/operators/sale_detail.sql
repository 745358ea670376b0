WITH l AS (SELECT i.venda_id, list({'id': i.id, 'produto_id': i.produto_id, 'quantidade': i.quantidade,
                                    'preco_unitario': i.preco_unitario, 'subtotal': i.subtotal,
                                    'produto_nome': p.nome, 'unidade': p.unidade} ORDER BY i.id) AS itens
           FROM itens_venda i JOIN produtos p ON p.id = i.produto_id GROUP BY i.venda_id)
SELECT v.id, v.data_venda, v.valor_total, v.desconto, v.status, c.nome AS cliente_nome,
       f.nome AS funcionario_nome, coalesce(l.itens, []) AS itens
FROM vendas v LEFT JOIN clientes c ON c.id = v.cliente_id LEFT JOIN funcionarios f ON f.id = v.funcionario_id
LEFT JOIN l ON l.venda_id = v.id
