WITH workbooks AS (
    SELECT *, rank() OVER (ORDER BY file_modified_at, file_name) = 1 AS is_first,
           rank() OVER (ORDER BY file_modified_at DESC, file_name DESC) = 1 AS is_last
    FROM reservations
),
old_lines AS (SELECT ordered_qty, po_value_usd, wbs_number, po_receipt_status FROM stored_lines WHERE is_active),
new_lines AS (SELECT ordered_qty, po_value_usd, wbs_number, po_receipt_status FROM $kept_lines),
old_book AS (SELECT * EXCLUDE (source_seq, file_name, file_modified_at, is_first, is_last) FROM workbooks WHERE is_first),
new_book AS (SELECT * EXCLUDE (source_seq, file_name, file_modified_at, is_first, is_last) FROM workbooks WHERE is_last),
-- Each metric as the fraction x / n.
old_values AS (
    FROM (UNPIVOT (SELECT 'lines' AS dataset, count(*) AS n, count(*) AS row_count, count(*) - count(COLUMNS(*)) AS "\0" FROM old_lines)
          ON COLUMNS(* EXCLUDE (dataset, n)) INTO NAME metric VALUE x)
    UNION ALL
    FROM (UNPIVOT (SELECT 'reservations' AS dataset, count(*) AS n, count(*) AS row_count, count(*) - count(COLUMNS(*)) AS "\0" FROM old_book)
          ON COLUMNS(* EXCLUDE (dataset, n)) INTO NAME metric VALUE x)
),
new_values AS (
    FROM (UNPIVOT (SELECT 'lines' AS dataset, count(*) AS n, count(*) AS row_count, count(*) - count(COLUMNS(*)) AS "\0" FROM new_lines)
          ON COLUMNS(* EXCLUDE (dataset, n)) INTO NAME metric VALUE x)
    UNION ALL
    FROM (UNPIVOT (SELECT 'reservations' AS dataset, count(*) AS n, count(*) AS row_count, count(*) - count(COLUMNS(*)) AS "\0" FROM new_book)
          ON COLUMNS(* EXCLUDE (dataset, n)) INTO NAME metric VALUE x)
),
compared AS (
    SELECT dataset, metric, metric = 'row_count' AS is_size, o.x AS old_x, c.x AS new_x,
           if(is_size, 1, greatest(o.n, 1)) AS old_n, if(is_size, 1, greatest(c.n, 1)) AS new_n,
           (new_x * old_n - old_x * new_n) / nullif(if(is_size, old_x, old_n * new_n), 0) AS delta
    FROM old_values o JOIN new_values c USING (dataset, metric)
)
SELECT dataset, metric, old_x / old_n AS baseline_value, new_x / new_n AS current_value, delta,
       CASE WHEN if(is_size, coalesce(abs(delta) > 0.2, new_x > 0), delta > 0.1) THEN 'alert' WHEN abs(delta) > 0.01 THEN 'notice' ELSE 'ok' END AS drift_level
FROM compared
