WITH cells AS (
    FROM (SELECT * EXCLUDE (line_item_number, ordered_qty, po_value_usd) FROM po_lines)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
),
counts AS (SELECT column_name, coalesce(cell, '<NULL>') AS shown_value, count(*) AS row_count FROM cells GROUP BY ALL)
SELECT column_name, CAST(row_number() OVER (PARTITION BY column_name ORDER BY row_count DESC, shown_value) AS INT) AS value_rank,
       shown_value, row_count
FROM counts
QUALIFY value_rank <= 20
