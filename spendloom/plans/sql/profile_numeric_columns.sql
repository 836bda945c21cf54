WITH columns(table_name, column_name, n, low, high, total, middle) AS (
    SELECT 'po_lines', 'line_item_number', count(v), min(v), max(v), sum(v), median(v::DECIMAL(38, 5))
    FROM (SELECT line_item_number::DECIMAL(38, 4) AS v FROM po_lines)
    UNION ALL SELECT 'po_lines', 'ordered_qty', count(v), min(v), max(v), sum(v), median(v::DECIMAL(38, 5))
    FROM (SELECT ordered_qty::DECIMAL(38, 4) AS v FROM po_lines)
    UNION ALL SELECT 'po_lines', 'po_value_usd', count(v), min(v), max(v), sum(v), median(v::DECIMAL(38, 5))
    FROM (SELECT po_value_usd::DECIMAL(38, 4) AS v FROM po_lines)
    UNION ALL SELECT 'gr_postings', 'quantity', count(v), min(v), max(v), sum(v), median(v::DECIMAL(38, 5))
    FROM (SELECT quantity::DECIMAL(38, 4) AS v FROM gr_postings)
    UNION ALL SELECT 'ir_postings', 'quantity', count(v), min(v), max(v), sum(v), median(v::DECIMAL(38, 5))
    FROM (SELECT quantity::DECIMAL(38, 4) AS v FROM ir_postings)
),
divided AS (SELECT *, CAST(total * 10000 AS HUGEINT) AS units, units // nullif(2 * n, 0) AS pairs FROM columns)
SELECT table_name, column_name, n AS value_count, low AS min_value, high AS max_value,
       CAST(CAST(2 * pairs + CAST(round_even((units - 2 * n * pairs) / nullif(n, 0), 0) AS INT) AS DECIMAL(30, 0)) * 0.0001 AS DECIMAL(38, 4))
           AS mean_value,
       middle::DOUBLE AS median_value
FROM divided
