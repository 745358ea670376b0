SELECT (SELECT count(*) FROM produtos WHERE ativo AND estoque_atual <= estoque_minimo) AS produtos_estoque_baixo,
       (SELECT count(*) FROM funcionarios WHERE ativo) AS funcionarios_ativos
