SELECT f.*, s.cliente_id FROM financeiro f JOIN servicos s ON s.id = f.servico_id
WHERE s.cliente_id IN (SELECT id FROM clientes)
