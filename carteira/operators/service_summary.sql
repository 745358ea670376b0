WITH j AS (SELECT s.*, c.nome AS cliente_nome FROM servicos s JOIN clientes c ON c.id = s.cliente_id
  WHERE s.criado_em >= TIMESTAMP '2024-01-01 00:00:00' AND s.criado_em <= TIMESTAMP '2025-12-31 23:59:59'),
p AS (SELECT servico_id, sum(valor_recebido) AS pago FROM financeiro GROUP BY servico_id)
SELECT count(*) AS total_servicos, coalesce(sum(j.valor_total), 0) AS valor_total_contratos,
       count(*) FILTER (WHERE j.status = 'Finalizado') AS servicos_pagos,
       count(*) FILTER (WHERE j.status = 'Pendente') AS servicos_pendentes,
       coalesce(sum(p.pago), 0) AS total_recebido,
       coalesce(sum(j.valor_total), 0) - coalesce(sum(p.pago), 0) AS total_pendente
FROM j LEFT JOIN p ON p.servico_id = j.id
