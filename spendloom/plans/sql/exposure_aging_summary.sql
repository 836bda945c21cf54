SELECT coalesce(time_bucket, 'ALL') AS time_bucket, DATE '2026-03-02' AS snapshot_date, count(*) AS line_count,
       coalesce(sum(grir_qty), 0) AS total_qty, coalesce(sum(grir_value), 0) AS total_value
FROM $build_grir_exposures
GROUP BY ROLLUP (time_bucket)
