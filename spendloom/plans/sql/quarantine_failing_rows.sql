WITH entries AS (FROM $parse_wbs_reports),
-- Per checked row, the names of the broken rules of each severity, with null for every rule that holds.
judged AS (
    SELECT 'po_line_items' AS dataset, po_line_id AS row_key,
           [if(count(*) OVER (PARTITION BY po_line_id) > 1, 'id_unique', NULL),
            if(NOT regexp_full_match(po_number, '[0-9]+'), 'po_number_integer', NULL),
            if(line_item_number < 0, 'line_number_non_negative', NULL),
            if(NOT regexp_full_match(plant_code, '[0-9]+'), 'plant_integer', NULL),
            if(ordered_qty IS NULL, 'ordered_qty_filled', NULL),
            if(po_value_usd IS NULL, 'po_value_usd_filled', NULL),
            if(open_po_qty IS NULL, 'open_po_qty_filled', NULL),
            if(open_po_value IS NULL, 'open_po_value_filled', NULL),
            if(cost_impact_value IS NULL, 'cost_impact_value_filled', NULL),
            if(open_po_qty < -1000, 'open_qty_floor', NULL),
            if(open_po_value < -1000000, 'open_value_floor', NULL),
            if(po_lifecycle_status IN ('open', 'closed', 'gts_blocked', 'pending_approval'), NULL, 'status_valid')] AS errors,
           []::VARCHAR[] AS warnings
    FROM $build_po_line_items
    UNION ALL
    SELECT 'po_transactions',
           printf('%s-%s-%s-%03d', po_line_id, posting_type, strftime(day, '%Y%m%d'),
                  row_number() OVER (PARTITION BY po_line_id, posting_type, day ORDER BY source_seq)),
           [if(po_line_id = '', 'keys_filled', NULL),
            if(posting_date IS NULL, 'posting_date_filled', NULL),
            if(quantity IS NULL, 'quantity_filled', NULL),
            if(cost_impact_qty IS NULL, 'cost_impact_qty_filled', NULL),
            if(cost_impact_amount IS NULL, 'cost_impact_amount_filled', NULL),
            if(cost_impact_amount IS NULL, 'amount_filled', NULL)], []
    FROM (SELECT *, coalesce(posting_date, DATE '1900-01-01') AS day FROM $cost_impact_ledger)
    UNION ALL
    SELECT 'grir_exposures', po_line_id,
           [if(grir_qty IS NULL OR days_open IS NULL, 'required_filled', NULL),
            if(grir_value IS NULL, 'grir_value_filled', NULL),
            if(grir_qty < 0, 'grir_qty_non_negative', NULL),
            if(grir_value < 0, 'grir_value_non_negative', NULL),
            if(days_open < 0, 'days_open_non_negative', NULL)], []
    FROM $build_grir_exposures
    UNION ALL
    SELECT 'reservations', source_seq::VARCHAR,
           [if(count(*) OVER (PARTITION BY reservation_line_id) > 1, 'id_unique', NULL),
            if(regexp_full_match(reservation_line_id, '[\s\v\x85\pZ]*'), 'id_filled', NULL),
            if(coalesce(reservation_number, '') = '', 'number_filled', NULL),
            if(reservation_line_number IS NULL, 'line_filled', NULL)],
           [if(open_reservation_qty IS NULL, 'qty_filled', NULL), if(open_reservation_value IS NULL, 'value_filled', NULL)]
    FROM $build_reservations
    UNION ALL
    SELECT 'wbs_reports', source_seq::VARCHAR, [],
           [CASE WHEN regexp_full_match(coalesce(wbs_cell, ''), '[\s\v\x85\pZ]*') THEN 'cell_filled'
                 WHEN source_seq NOT IN (SELECT source_seq FROM entries) THEN 'cell_parsed' END]
    FROM wbs_reports WHERE report_level IN ('Project', 'Operation', 'Operation Activity')
    UNION ALL
    SELECT 'wbs_entries', source_seq || '-' || entry_position, [], ['entry_unique']
    FROM entries
    QUALIFY row_number() OVER (PARTITION BY wbs_number
        ORDER BY list_position(['Project', 'Operation', 'Operation Activity'], wbs_source), source_seq, entry_position) > 1
    UNION ALL
    SELECT 'wbs_details', wbs_number, [if(count(*) OVER (PARTITION BY wbs_number) > 1, 'number_unique', NULL)],
           [if(regexp_full_match(wbs_number, 'J\.\d{2}\.\d{6}'), NULL, 'number_format')]
    FROM $build_wbs_details
)
SELECT dataset, row_key, list_sort(list_distinct(errors || warnings)) AS broken_rules,
       if(list_count(errors) > 0, 'error', 'warning') AS severity
FROM judged WHERE len(broken_rules) > 0
