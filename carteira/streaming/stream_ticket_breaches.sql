SELECT id, prioridade, funcionario_id, prazo
FROM (SELECT *, data_criacao + to_hours(sla_horas) AS prazo FROM tickets)
WHERE CASE WHEN status IN ('Resolvido', 'Fechado') THEN data_resolucao > prazo ELSE prazo < TIMESTAMP '2026-07-01' END
