SELECT * FROM (SELECT s.*, c.nome AS cliente_nome FROM servicos s JOIN clientes c ON c.id = s.cliente_id
  WHERE s.criado_em >= TIMESTAMP '2024-01-01 00:00:00' AND s.criado_em <= TIMESTAMP '2025-12-31 23:59:59'
    AND s.status = 'Finalizado' AND (c.nome ILIKE '%ara%' OR c.documento ILIKE '%ara%')) r
