-- Prices and ages the exposed lines in `unpriced` as of their `snapshot_date`.
SELECT po_line_id, CAST(qty AS DECIMAL(18, 4)) AS grir_qty, priced AS grir_value, first_exposure_date,
       CAST(coalesce(snapshot_date - first_exposure_date, 0) AS INT) AS days_open,
       CASE WHEN days_open <= 30 THEN '<1 month'
            WHEN days_open <= 90 THEN '1-3 months'
            WHEN days_open <= 180 THEN '3-6 months'
            WHEN days_open <= 365 THEN '6-12 months'
            ELSE '>1 year' END AS time_bucket,
       snapshot_date
FROM $amounts_at_line_price
