WITH b AS (SELECT DISTINCT i.venda_id, i.produto_id FROM itens_venda i JOIN vendas v ON v.id = i.venda_id
           WHERE i.produto_id IS NOT NULL AND v.status <> 'Cancelada'),
n AS (SELECT produto_id, count(*) AS n FROM b GROUP BY produto_id),
p AS (SELECT x.produto_id, y.produto_id AS companheiro_id, count(*) AS vendas_juntas
      FROM b x JOIN b y ON x.venda_id = y.venda_id AND x.produto_id <> y.produto_id
      GROUP BY ALL HAVING count(*) >= 3),
r AS (SELECT p.*, p.vendas_juntas * (SELECT count(DISTINCT venda_id) FROM b) / (n.n * m.n) AS lift,
             row_number() OVER (PARTITION BY p.produto_id
                                ORDER BY p.vendas_juntas / m.n DESC, p.vendas_juntas DESC, companheiro_id) AS posicao
      FROM p JOIN n ON n.produto_id = p.produto_id JOIN n m ON m.produto_id = p.companheiro_id)
SELECT produto_id, posicao, companheiro_id, vendas_juntas, lift FROM r WHERE posicao <= 5
