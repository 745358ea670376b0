WITH j AS (SELECT s.*, c.nome AS cliente_nome FROM servicos s JOIN clientes c ON c.id = s.cliente_id
  WHERE s.criado_em >= TIMESTAMP '2024-01-01 00:00:00' AND s.criado_em <= TIMESTAMP '2025-12-31 23:59:59'),
c AS (SELECT count(*) AS n, count(*) FILTER (WHERE status = 'Finalizado') AS p,
             count(*) FILTER (WHERE status = 'Pendente') AS q FROM j)
SELECT CASE WHEN n > 0 THEN (200 * p + n) // (2 * n) ELSE 0 END AS pct_pagos,
       CASE WHEN n > 0 THEN (200 * q + n) // (2 * n) ELSE 0 END AS pct_pendentes FROM c
