WITH @data_rows,
located AS (
    SELECT archivo, _row, cells,
           CASE WHEN len(list_filter(hdr, lambda x: x = 'HORA DESPACHO')) = 1 THEN list_position(hdr, 'HORA DESPACHO') END AS p_time,
           CASE WHEN len(list_filter(hdr, lambda x: x = 'FECHA DESPACHO')) = 1 THEN list_position(hdr, 'FECHA DESPACHO') END AS p_date,
           CASE WHEN len(list_filter(hdr, lambda x: x = 'ARTICULO')) = 1 THEN list_position(hdr, 'ARTICULO') END AS p_art
    FROM data_rows
),
texts AS (
    SELECT archivo, _row,
           nullif(trim(cells[p_time], ' ' || chr(9)), '') AS t_time,
           nullif(trim(cells[p_date], ' ' || chr(9)), '') AS t_date,
           nullif(trim(cells[p_art], ' ' || chr(9)), '') AS t_art
    FROM located
),
times AS (
    SELECT *, CASE WHEN regexp_full_match(t_time, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
                   THEN (try_cast(trim(t_time) AS DOUBLE) * 24.0) * 3600.0 END AS s
    FROM texts
),
dates AS (
    SELECT *, regexp_replace(regexp_replace(regexp_replace(regexp_replace(
                  regexp_replace(t_date, '[-/. ]+', '-', 'g'),
                  '^(\d{2})(\d{2})(\d{2}|\d{4})$', '\1-\2-\3'),
                  '-(69|[7-9]\d)$', '-19\1'), '-(\d{2})$', '-20\1'), '^\s+|\s+$', '', 'g') AS t
    FROM times
),
features AS (
    SELECT *,
           CASE WHEN s IS NOT NULL AND NOT isnan(s) AND abs(s) < 9.0e15 THEN floor(s / 3600.0)::INTEGER END AS hour,
           coalesce(
               CASE WHEN regexp_full_match(t, '\d{1,2}-\d{1,2}-\d{4}') THEN try_strptime(t, '%d-%m-%Y')::DATE END,
               CASE WHEN regexp_full_match(lower(t), '\d{1,2}-(jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec)-\d{4}')
                    THEN try_strptime(t, '%d-%b-%Y')::DATE END,
               CASE WHEN regexp_full_match(lower(t), '\d{1,2}-(january|february|march|april|may|june|july|august|september|october|november|december)-\d{4}')
                    THEN try_strptime(t, '%d-%B-%Y')::DATE END
           ) AS fecha,
           upper(regexp_replace(t_art, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g')) AS articulo_norm
    FROM dates
),
dict AS (
    SELECT upper(regexp_replace(a, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g')) AS articulo_norm,
           arg_min(c, entry_row) FILTER (WHERE c IS NOT NULL) AS codigo
    FROM (SELECT entry_row, nullif(trim(articulo, ' ' || chr(9)), '') AS a, nullif(trim(codigo, ' ' || chr(9)), '') AS c
          FROM article_dictionary)
    WHERE a IS NOT NULL
    GROUP BY 1
)
SELECT isodow(f.fecha)::INTEGER AS iso_dow,
       CASE WHEN f.hour IS NOT NULL THEN printf('%02d:00-%02d:59', f.hour, f.hour) END AS grupo_horas,
       CASE WHEN f.hour >= 17 THEN 'SI' ELSE 'NO' END AS extension_17,
       count(*)::BIGINT AS n_rows,
       count(d.codigo)::BIGINT AS n_mapped
FROM features f LEFT JOIN dict d ON f.articulo_norm = d.articulo_norm
GROUP BY ALL
