-- The drift reports from a rescan of all rows, with exact distinct counts where the job estimates.
WITH runs (run_date, previous, reach) AS (
    VALUES (DATE '2026-02-02', DATE '2025-09-01', DATE '2026-02-02'),
           (DATE '2026-02-23', DATE '2026-02-02', DATE '2026-02-23'),
           (DATE '2026-03-02', DATE '2026-02-23', DATE 'infinity')
),
details AS (
    SELECT d.*, coalesce((SELECT min(po_creation_date) FROM $clean_po_lines l WHERE l.po_number = d.po_number), DATE '-infinity') AS first_seen
    FROM po_details d
),
arrivals AS (
    SELECT 'gr_postings' AS dataset, first_seen, to_json(t) AS cells FROM gr_postings t
    UNION ALL SELECT 'ir_postings', first_seen, to_json(t) FROM ir_postings t
    UNION ALL SELECT 'wbs_reports', first_seen, to_json(t) FROM wbs_reports t
    UNION ALL SELECT 'po_details', first_seen, to_json(t) FROM details t
),
metrics AS (
    SELECT dataset, if(column_name = 'source_seq', 'row_count', column_name) AS metric
    FROM (SELECT 'gr_postings' AS dataset, column_name FROM (DESCRIBE gr_postings)
          UNION ALL SELECT 'ir_postings', column_name FROM (DESCRIBE ir_postings)
          UNION ALL SELECT 'wbs_reports', column_name FROM (DESCRIBE wbs_reports)
          UNION ALL SELECT 'po_details', column_name FROM (DESCRIBE po_details))
    WHERE column_name <> 'first_seen'
),
counts AS (
    SELECT run_date, m.dataset, metric, metric = 'row_count' AS is_size,
           count(cells) FILTER (first_seen <= previous AND (cells ->> metric) IS NULL) AS old_x,
           count(cells) FILTER (first_seen <= reach AND (cells ->> metric) IS NULL) AS new_x,
           if(is_size, 1, greatest(count(cells) FILTER (first_seen <= previous), 1)) AS old_n,
           if(is_size, 1, greatest(count(cells) FILTER (first_seen <= reach), 1)) AS new_n,
           count(DISTINCT cells ->> metric) FILTER (first_seen <= reach) AS distinct_count
    FROM runs, metrics m LEFT JOIN arrivals a ON a.dataset = m.dataset
    GROUP BY run_date, m.dataset, metric
)
SELECT run_date, dataset, metric, old_x / old_n AS baseline_value, new_x / new_n AS current_value,
       (new_x * old_n - old_x * new_n) / nullif(if(is_size, old_x, old_n * new_n), 0) AS delta,
       CASE WHEN if(is_size, coalesce(abs(delta) > 0.2, new_x > 0), delta > 0.1) THEN 'alert'
            WHEN abs(delta) > 0.01 THEN 'notice' ELSE 'ok' END AS drift_level,
       if(is_size, NULL, distinct_count) AS distinct_estimate
FROM counts
