WITH terms AS (FROM amortisation_terms QUALIFY source_seq = max(source_seq) OVER (PARTITION BY mapping_id)),
instalments AS (
    SELECT d.project_id, CAST(actual_amount * 100 AS HUGEINT) AS a, CAST(future_amount * 100 AS HUGEINT) AS f,
           if(is_amortised, if(period_months BETWEEN 1 AND 120, period_months, 12), 1) AS parts, unnest(range(parts)) AS n,
           date_trunc('month', CASE WHEN is_amortised AND start_date IS NOT NULL THEN start_date
                                    WHEN expected_delivery_date IS NOT NULL THEN least(expected_delivery_date, DATE '2026-06-01') END) AS first_month
    FROM $mapping_detail d JOIN $split_mapped_amount USING (mapping_id) JOIN po_mappings USING (mapping_id) LEFT JOIN terms USING (mapping_id)
),
spend AS (
    SELECT project_id, CAST(first_month + to_months(CAST(n AS INT)) AS DATE) AS month_start,
           sum(CAST(a * (n + 1) // parts - a * n // parts AS DECIMAL(20, 0)) * 0.01) AS actual,
           sum(CAST(f * (n + 1) // parts - f * n // parts AS DECIMAL(20, 0)) * 0.01) AS future
    FROM instalments WHERE project_id IS NOT NULL AND first_month IS NOT NULL GROUP BY ALL
),
months AS (
    SELECT project_id,
           CAST(unnest(generate_series(min(month_start), greatest(max(month_start), DATE '2026-06-01'), INTERVAL 1 MONTH)) AS DATE) AS month_start
    FROM spend GROUP BY project_id
)
SELECT project_id, month_start, coalesce(actual, 0) AS actual_amount, coalesce(future, 0) AS future_amount,
       sum(actual + future) OVER (PARTITION BY project_id ORDER BY month_start) AS cumulative_amount
FROM months LEFT JOIN spend USING (project_id, month_start)
