WITH h AS (SELECT DISTINCT run_id, run_at, archivo, hash, registros FROM audit_history),
runs AS (SELECT run_id, max(run_at) AS run_at FROM h GROUP BY run_id),
ranked AS (SELECT run_id, row_number() OVER (ORDER BY run_at DESC, run_id DESC) AS k FROM runs),
cur AS (SELECT archivo, hash, registros FROM h JOIN ranked USING (run_id) WHERE k = 1),
prev AS (SELECT archivo, hash, registros FROM h JOIN ranked USING (run_id) WHERE k = 2)
SELECT coalesce(c.archivo, p.archivo) AS archivo,
       CASE WHEN p.archivo IS NULL THEN 'added' WHEN c.archivo IS NULL THEN 'removed'
            WHEN p.hash IS NOT DISTINCT FROM c.hash AND p.registros IS NOT DISTINCT FROM c.registros THEN 'unchanged'
            ELSE 'changed' END AS status,
       p.hash AS prev_hash, p.registros::BIGINT AS prev_registros, c.hash, c.registros::BIGINT AS registros
FROM prev p FULL OUTER JOIN cur c ON p.archivo = c.archivo
