SELECT 'GR' AS posting_type, * FROM gr_postings
UNION ALL
SELECT 'IR' AS posting_type, * FROM ir_postings
