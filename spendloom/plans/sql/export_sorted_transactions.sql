SELECT row_number() OVER (ORDER BY po_line_id, transaction_type, posting_date, string_split(transaction_id, '-')[-1]::INT)
           AS export_position, *
FROM $build_po_transactions
