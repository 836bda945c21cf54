WITH keyed(dataset, business_key, source_seq) AS (
    SELECT 'po_details', po_number || '-' || coalesce(po_line_item, 0), source_seq FROM po_details
    UNION ALL SELECT 'reservations', reservation_line_id, source_seq FROM $build_reservations
    UNION ALL SELECT 'wbs', wbs_number, source_seq FROM $parse_wbs_reports
)
SELECT dataset, business_key, count(*) AS occurrences, min(source_seq) AS first_source_seq
FROM keyed
GROUP BY ALL
HAVING count(business_key) > 1
