WITH details AS (
    SELECT po_number || '-' || coalesce(po_line_item, 0) AS line_id,
           if(regexp_full_match(requisition_number, '[0-9]+(\.0)?'),
              coalesce(nullif(ltrim(split_part(requisition_number, '.', 1), '0'), ''), '0'),
              cart_number) AS pr_number,
           requisition_item AS pr_line, cart_creator, count(*) OVER (PARTITION BY line_id) AS listings
    FROM po_details
    QUALIFY source_seq = min(source_seq) OVER (PARTITION BY line_id)
)
SELECT po_line_id, pr_number, pr_line,
       CASE WHEN vendor_category = 'OPS' THEN 'FMT'
            WHEN regexp_full_match(pr_number, '4[0-9]{9}') THEN 'M&S Prime'
            ELSE cart_creator END AS requester,
       coalesce(listings, 0) AS detail_rows
FROM $kept_lines LEFT JOIN details ON line_id = po_line_id
