WITH d AS (
    SELECT entry_row, nullif(trim(articulo, ' ' || chr(9)), '') AS a, nullif(trim(codigo, ' ' || chr(9)), '') AS c
    FROM article_dictionary
),
k AS (
    SELECT upper(regexp_replace(a, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g')) AS articulo_norm, c, entry_row
    FROM d WHERE a IS NOT NULL
)
SELECT articulo_norm, arg_min(c, entry_row) FILTER (WHERE c IS NOT NULL) AS codigo_iglobal
FROM k GROUP BY articulo_norm
