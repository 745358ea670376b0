WITH c AS (SELECT DISTINCT id, cliente_id, data_contato FROM contatos
           WHERE cliente_id IS NOT NULL AND data_contato IS NOT NULL),
n AS (SELECT *, coalesce(epoch_us(data_contato) - epoch_us(lag(data_contato) OVER w) > 30 * 86400000000, true) AS nova
      FROM c WINDOW w AS (PARTITION BY cliente_id ORDER BY data_contato, id)),
s AS (SELECT *, CAST(count(*) FILTER (nova) OVER (PARTITION BY cliente_id ORDER BY data_contato, id) AS INTEGER) AS sessao
      FROM n)
SELECT cliente_id, sessao, min(data_contato) AS inicio, max(data_contato) AS fim, count(*) AS contatos
FROM s GROUP BY ALL
