WITH profiles AS (
    FROM (UNPIVOT (SELECT 'po_lines' AS table_name, {'kind': typeof(min(COLUMNS(*))), 'n': count(*), 'filled': count(COLUMNS(*)),
                                                     'different': count(DISTINCT COLUMNS(*))} AS "\0" FROM po_lines)
          ON COLUMNS(* EXCLUDE (table_name)) INTO NAME column_name VALUE p)
    UNION ALL
    FROM (UNPIVOT (SELECT 'gr_postings' AS table_name, {'kind': typeof(min(COLUMNS(*))), 'n': count(*), 'filled': count(COLUMNS(*)),
                                                        'different': count(DISTINCT COLUMNS(*))} AS "\0" FROM gr_postings)
          ON COLUMNS(* EXCLUDE (table_name)) INTO NAME column_name VALUE p)
    UNION ALL
    FROM (UNPIVOT (SELECT 'ir_postings' AS table_name, {'kind': typeof(min(COLUMNS(*))), 'n': count(*), 'filled': count(COLUMNS(*)),
                                                        'different': count(DISTINCT COLUMNS(*))} AS "\0" FROM ir_postings)
          ON COLUMNS(* EXCLUDE (table_name)) INTO NAME column_name VALUE p)
)
SELECT table_name, column_name, CASE p.kind WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' ELSE lower(p.kind) END AS data_type,
       p.n AS row_count, p.n - p.filled AS null_count,
       CAST(round_even(10000 * null_count / nullif(row_count, 0), 0) / 100 AS DECIMAL(5, 2)) AS null_pct, p.different AS distinct_count
FROM profiles
