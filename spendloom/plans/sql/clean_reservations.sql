SELECT source_seq, file_name, reservation_line_id, reservation_number, reservation_line_number, pegged_po_line, pegged_po
FROM $normalised_reservations
WHERE is_newest AND NOT is_internal
