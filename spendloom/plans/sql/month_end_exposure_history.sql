WITH month_ends AS (SELECT last_day(DATE '2023-01-01' + to_months(CAST(n AS INT))) AS snapshot_date FROM range(38) t(n)),
unpriced AS (
    SELECT snapshot_date, po_line_id, cents, units, arg_max(net, place) AS qty,
           max(posting_date) FILTER (net > 0 AND net_before <= 0) AS first_exposure_date
    FROM $running_quantities JOIN month_ends ON posting_date <= snapshot_date
    WHERE is_simple AND NOT is_closed
    GROUP BY snapshot_date, po_line_id, cents, units
    HAVING qty > 0
)
SELECT snapshot_date, time_bucket, count(*) AS line_count, sum(grir_qty) AS total_qty,
       coalesce(sum(grir_value), 0) AS total_value
FROM $aged_exposures
GROUP BY ALL
