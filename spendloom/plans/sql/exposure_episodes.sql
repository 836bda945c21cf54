WITH steps AS (SELECT * FROM $running_quantities WHERE is_simple),
starts AS (
    SELECT po_line_id, place AS first_place, posting_date AS start_date,
           row_number() OVER (PARTITION BY po_line_id ORDER BY place) AS episode_number
    FROM steps WHERE net > 0 AND net_before <= 0
),
ends AS (
    SELECT po_line_id, place AS last_place, posting_date AS end_date,
           row_number() OVER (PARTITION BY po_line_id ORDER BY place) AS episode_number
    FROM steps WHERE net <= 0 AND net_before > 0
)
SELECT po_line_id, episode_number, start_date, end_date, last_place IS NULL AS is_open, max(net) AS peak_qty,
       CAST(if(last_place IS NULL, DATE '2026-03-02', end_date) - start_date AS INT) AS days_open
FROM starts LEFT JOIN ends USING (po_line_id, episode_number) JOIN steps USING (po_line_id)
WHERE place >= first_place AND (last_place IS NULL OR place < last_place)
GROUP BY ALL
