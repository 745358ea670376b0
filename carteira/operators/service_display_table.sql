SELECT s.id, s.titulo, c.nome AS cliente_nome,
       coalesce(strftime(s.criado_em, '%d/%m/%Y'), '-') AS criado_em_fmt,
       coalesce(strftime(s.prazo_entrega, '%Y-%m-%d'), '-') AS prazo_fmt,
       'R$ ' || replace(replace(replace(format('{:,.2f}', CAST(coalesce(s.valor_total, 0) AS DOUBLE)), ',', '_'), '.', ','), '_', '.') AS valor_fmt,
       coalesce(regexp_replace(regexp_replace(strip_accents(lower(s.status)), '\s', '-', 'g'), '^-', ''), '') AS status_slug,
       CASE WHEN lower(s.status) = 'cancelado' AND s.descricao IS NOT NULL AND s.descricao <> '' THEN s.descricao END AS motivo_cancelamento
FROM servicos s JOIN clientes c ON c.id = s.cliente_id
