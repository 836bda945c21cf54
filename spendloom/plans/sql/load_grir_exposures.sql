WITH earlier AS (
    WITH gr_postings AS (FROM gr_postings WHERE first_seen <= DATE '2026-02-02'),
         ir_postings AS (FROM ir_postings WHERE first_seen <= DATE '2026-02-02')
    FROM $exposed_lines
),
batches AS (
    (WITH unpriced AS (SELECT *, DATE '2026-02-02' AS snapshot_date FROM earlier)
     SELECT *, TIMESTAMPTZ '2026-02-02 06:00:00+00' AS loaded_at FROM $aged_exposures)
    UNION ALL
    (WITH unpriced AS (SELECT *, DATE '2026-03-02' AS snapshot_date FROM earlier)
     SELECT *, TIMESTAMPTZ '2026-03-02 05:00:00+00' FROM $aged_exposures)
    UNION ALL
    SELECT *, TIMESTAMPTZ '2026-03-02 06:00:00+00' FROM $build_grir_exposures
)
SELECT po_line_item_id, grir_qty, coalesce(grir_value, 0) AS grir_value, first_exposure_date, days_open, time_bucket,
       snapshot_date, min(loaded_at) OVER same_key AS created_at, loaded_at AS updated_at
FROM batches JOIN stored_lines USING (po_line_id)
WHERE is_active
WINDOW same_key AS (PARTITION BY po_line_item_id, snapshot_date)
QUALIFY loaded_at = max(loaded_at) OVER same_key
