WITH counts AS (
    SELECT count(*) AS checked_rows,
           count(*) FILTER (copies > 1) AS id_unique,
           count(*) FILTER (regexp_full_match(reservation_line_id, '[\s\v\x85\pZ]*')) AS id_filled,
           count(*) FILTER (coalesce(reservation_number, '') = '') AS number_filled,
           count(*) - count(reservation_line_number) AS line_filled,
           count(*) - count(open_reservation_qty) AS qty_filled,
           count(*) - count(open_reservation_value) AS value_filled
    FROM (SELECT *, count(*) OVER (PARTITION BY reservation_line_id) AS copies FROM $build_reservations)
)
SELECT rule_name, if(rule_name IN ('qty_filled', 'value_filled'), 'warning', 'error') AS severity, checked_rows, failing_rows
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (checked_rows)) INTO NAME rule_name VALUE failing_rows)
