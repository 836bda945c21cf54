SELECT CAST(date_trunc('week', posting_date) AS DATE) AS week_start, count(*) AS posting_count,
       count(*) FILTER (quantity < 0) AS reversal_count, count(*) FILTER (first_seen - posting_date > 7) AS late_count,
       CAST(max(first_seen - posting_date) AS INT) AS max_delay_days
FROM ir_postings
WHERE posting_date IS NOT NULL
GROUP BY ALL
