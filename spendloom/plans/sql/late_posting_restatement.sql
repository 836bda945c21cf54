WITH earlier AS (
    WITH gr_postings AS (FROM gr_postings WHERE first_seen <= DATE '2026-02-02'),
         ir_postings AS (FROM ir_postings WHERE first_seen <= DATE '2026-02-02')
    FROM $cost_impact_ledger
),
paired AS (
    SELECT CAST(date_trunc('month', c.posting_date) AS DATE) AS month_start, e.source_seq IS NULL AS is_new,
           NOT is_new AND c.cost_impact_qty IS DISTINCT FROM e.cost_impact_qty AS is_restated,
           coalesce(e.cost_impact_amount, 0) AS was, coalesce(c.cost_impact_amount, 0) AS amount
    FROM $cost_impact_ledger c LEFT JOIN earlier e ON c.posting_type = e.posting_type AND c.source_seq = e.source_seq
    WHERE c.posting_date IS NOT NULL
)
SELECT month_start, sum(was) AS earlier_amount,
       count(*) FILTER (is_new) AS new_postings, sum(if(is_new, amount, 0)) AS new_amount,
       count(*) FILTER (is_restated) AS restated_postings, sum(if(is_restated, amount - was, 0)) AS restated_amount,
       sum(amount) AS current_amount
FROM paired
GROUP BY ALL
