WITH opening AS (
    WITH gr_postings AS (FROM gr_postings WHERE first_seen <= DATE '2026-02-02'),
         ir_postings AS (FROM ir_postings WHERE first_seen <= DATE '2026-02-02')
    FROM $build_grir_exposures
)
SELECT CASE WHEN o.po_line_id IS NULL THEN 'new'
            WHEN c.po_line_id IS NULL THEN 'cleared'
            ELSE ['reduced', 'unchanged', 'grown'][2 + sign(c.grir_qty - o.grir_qty)] END AS movement,
       count(*) AS line_count, coalesce(sum(o.grir_value), 0) AS opening_value, coalesce(sum(c.grir_value), 0) AS closing_value,
       closing_value - opening_value AS value_change
FROM opening o FULL JOIN $build_grir_exposures c ON o.po_line_id = c.po_line_id
GROUP BY movement
