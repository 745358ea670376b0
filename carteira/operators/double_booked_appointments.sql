WITH c AS (SELECT id, funcionario_id, data_inicio, data_fim FROM compromissos
           WHERE data_fim > data_inicio AND status IS DISTINCT FROM 'Cancelado')
SELECT a.id, a.funcionario_id, a.data_inicio, a.data_fim, count(*) AS conflitos
FROM c a JOIN c b ON a.funcionario_id = b.funcionario_id AND a.id <> b.id
                 AND a.data_inicio < b.data_fim AND b.data_inicio < a.data_fim
GROUP BY ALL
