SELECT id, nome, tipo,
       CASE WHEN leads_gerados > 0 THEN (CAST(orcamento * 100 AS HUGEINT) * 2 + leads_gerados) // (2 * leads_gerados) / 100 END AS custo_por_lead,
       CASE WHEN conversoes > 0 THEN (CAST(orcamento * 100 AS HUGEINT) * 2 + conversoes) // (2 * conversoes) / 100 END AS custo_por_conversao,
       CASE WHEN leads_gerados > 0 THEN (CAST(conversoes AS HUGEINT) * 2000 + leads_gerados) // (2 * leads_gerados) / 10 END AS taxa_conversao
FROM campanhas
