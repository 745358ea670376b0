SELECT s.*, c.nome AS nome_cliente FROM servicos s JOIN clientes c ON c.id = s.cliente_id
