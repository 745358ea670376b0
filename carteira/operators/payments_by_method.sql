WITH j AS (SELECT s.*, c.nome AS cliente_nome FROM servicos s JOIN clientes c ON c.id = s.cliente_id
  WHERE s.criado_em >= TIMESTAMP '2024-01-01 00:00:00' AND s.criado_em <= TIMESTAMP '2025-12-31 23:59:59')
SELECT metodo_pagamento, count(*) AS quantidade, coalesce(sum(valor_recebido), 0) AS total
FROM financeiro WHERE servico_id IN (SELECT id FROM j) GROUP BY metodo_pagamento
