WITH l AS (SELECT *, coalesce(estagio IN ('Ganho', 'Perdido'), false) AS decidido, TIMESTAMP '2026-07-01' AS agora,
                  coalesce(CAST(valor AS DOUBLE) * probabilidade / 100, 0) AS peso FROM leads),
a AS (SELECT decidido, peso,
             CAST(floor(epoch_us(CASE WHEN decidido THEN data_atualizacao ELSE agora END - data_criacao) / 86400000000) AS BIGINT) AS idade
      FROM l WHERE (data_criacao IS NULL OR data_criacao <= agora)
               AND (NOT decidido OR data_atualizacao BETWEEN data_criacao AND agora)),
h AS (SELECT d.idade, count(*) FILTER (b.decidido AND b.idade = d.idade) / count(*) AS chance
      FROM (SELECT DISTINCT idade FROM a WHERE decidido) d JOIN a b ON b.idade >= d.idade GROUP BY d.idade),
o AS (SELECT idade, sum(peso) AS peso FROM a WHERE NOT decidido GROUP BY idade),
p AS (SELECT o.peso, strftime(DATE '2026-07-01' + CAST(h.idade - o.idade AS INTEGER), '%Y-%m') AS mes,
             h.chance * coalesce(product(1 - h.chance) OVER (PARTITION BY o.idade ORDER BY h.idade
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 1) AS chance
      FROM o JOIN h ON h.idade > o.idade)
SELECT mes, sum(peso * chance) AS receita_esperada FROM p GROUP BY mes
UNION ALL
SELECT NULL, coalesce((SELECT sum(peso) FROM o), 0) - coalesce((SELECT sum(peso * chance) FROM p), 0)
