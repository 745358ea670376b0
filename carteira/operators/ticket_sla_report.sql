WITH t AS (
  SELECT *, data_criacao + to_hours(sla_horas) AS prazo, coalesce(status IN ('Resolvido', 'Fechado'), false) AS fechado FROM tickets)
SELECT strftime(data_criacao, '%Y-%m') AS mes, prioridade, count(*) AS total,
       count(*) FILTER (fechado AND data_resolucao <= prazo) AS no_prazo,
       count(*) FILTER ((fechado AND data_resolucao > prazo) OR (NOT fechado AND prazo < TIMESTAMP '2026-07-01')) AS violados,
       count(*) FILTER (NOT fechado AND prazo >= TIMESTAMP '2026-07-01') AS em_curso,
       count(*) FILTER (prazo IS NULL OR (fechado AND data_resolucao IS NULL)) AS indefinidos
FROM t GROUP BY ALL
