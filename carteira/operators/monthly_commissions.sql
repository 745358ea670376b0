SELECT v.funcionario_id, strftime(v.data_venda, '%Y-%m') AS mes, f.nome, count(*) AS total_vendas,
       coalesce(sum(v.valor_total), 0)::DECIMAL(20,2) AS valor_total, f.comissao_pct,
       round(coalesce(sum(v.valor_total), 0)::DECIMAL(20,2) * coalesce(f.comissao_pct, 0) * 0.01, 2)::DECIMAL(20,2) AS comissao
FROM vendas v JOIN funcionarios f ON f.id = v.funcionario_id
WHERE v.status = 'Concluída' AND v.data_venda IS NOT NULL
GROUP BY v.funcionario_id, mes, f.nome, f.comissao_pct
