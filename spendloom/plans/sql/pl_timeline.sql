WITH spend AS (
    SELECT project_id, least(CAST(date_trunc('month', expected_delivery_date) AS DATE), DATE '2026-06-01') AS month_start,
           sum(actual_amount) AS actual, sum(future_amount) AS future
    FROM $mapping_detail JOIN $split_mapped_amount USING (mapping_id)
    WHERE project_id IS NOT NULL AND expected_delivery_date IS NOT NULL
    GROUP BY ALL
),
months AS (
    SELECT project_id, CAST(unnest(generate_series(min(month_start), DATE '2026-06-01', INTERVAL 1 MONTH)) AS DATE) AS month_start
    FROM spend GROUP BY project_id
)
SELECT project_id, month_start, coalesce(actual, 0) AS actual_amount, coalesce(future, 0) AS future_amount,
       sum(actual + future) OVER (PARTITION BY project_id ORDER BY month_start) AS cumulative_amount
FROM months LEFT JOIN spend USING (project_id, month_start)
