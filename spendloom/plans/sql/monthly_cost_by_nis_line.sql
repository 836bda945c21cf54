WITH months AS (
    SELECT coalesce(nullif(nis_line, ''), 'Unassigned') AS nis_line, CAST(date_trunc('month', posting_date) AS DATE) AS month_start,
           count(*) AS posting_count, coalesce(sum(cost_impact_amount), 0) AS cost_amount
    FROM $cost_impact_ledger JOIN $kept_lines USING (po_line_id)
    WHERE posting_date IS NOT NULL AND NOT starts_with(coalesce(wbs_number, ''), 'C.')
    GROUP BY 1, 2
)
SELECT *, sum(cost_amount) OVER (PARTITION BY nis_line, year(month_start) ORDER BY month_start) AS year_to_date_amount
FROM months
