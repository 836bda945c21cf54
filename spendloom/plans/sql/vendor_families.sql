WITH RECURSIVE links(a, b) AS (
    SELECT vendor_id, ultimate_vendor_id FROM po_lines UNION SELECT ultimate_vendor_id, vendor_id FROM po_lines
),
-- Every vendor passes its label on to the neighbours that have a higher one, until nothing changes.
labels(vendor_id, family_id) USING KEY (vendor_id) AS (
    SELECT DISTINCT a, a FROM links WHERE a IS NOT NULL
    UNION ALL
    SELECT b, min(changed.family_id)
    FROM labels changed JOIN links ON a = changed.vendor_id JOIN recurring.labels known ON known.vendor_id = b
    WHERE changed.family_id < known.family_id
    GROUP BY b
)
SELECT vendor_id, family_id, count(*) OVER family AS family_size, coalesce(sum(spend) OVER family, 0) AS family_value
FROM labels LEFT JOIN (SELECT vendor_id, sum(po_value_usd) AS spend FROM po_lines GROUP BY ALL) USING (vendor_id)
WINDOW family AS (PARTITION BY family_id)
