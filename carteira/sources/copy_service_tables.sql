SELECT 'clientes' AS tabela, count(*) AS linhas, max(id) AS max_id FROM clientes
UNION ALL SELECT 'servicos', count(*), max(id) FROM servicos
UNION ALL SELECT 'financeiro', count(*), max(id) FROM financeiro
