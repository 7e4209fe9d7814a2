WITH d AS (SELECT nullif(trim(articulo, ' ' || chr(9)), '') AS a FROM article_dictionary),
k AS (SELECT upper(regexp_replace(a, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g')) AS key FROM d)
SELECT count(*)::BIGINT AS n_rows, count(DISTINCT key)::BIGINT AS n_keys,
       (count(*) - count(DISTINCT key))::BIGINT AS n_collapsed
FROM k
