SELECT status, count(*) AS count FROM vendas WHERE data_venda >= TIMESTAMP '2026-03-01 00:00:00' AND data_venda < TIMESTAMP '2026-04-01 00:00:00' GROUP BY status
