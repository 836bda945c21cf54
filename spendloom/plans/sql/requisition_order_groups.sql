WITH RECURSIVE lines AS MATERIALIZED (
    SELECT po_number, pr_number, po_value_usd FROM $enrich_po_lines JOIN po_lines USING (po_line_id) WHERE pr_number <> ''
),
pairs AS (SELECT DISTINCT po_number, min(po_number) OVER (PARTITION BY pr_number) AS lowest FROM lines),
links(a, b) AS (SELECT po_number, lowest FROM pairs UNION SELECT lowest, po_number FROM pairs),
-- Every order passes its label on to the neighbours that have a higher one, until nothing changes.
labels(po_number, group_id) USING KEY (po_number) AS (
    SELECT DISTINCT a, a FROM links
    UNION ALL
    SELECT b, min(changed.group_id)
    FROM labels changed JOIN links ON a = changed.po_number JOIN recurring.labels known ON known.po_number = b
    WHERE changed.group_id < known.group_id
    GROUP BY b
),
totals AS (
    SELECT group_id, count(DISTINCT po_number) AS group_orders, count(DISTINCT pr_number) AS group_requisitions,
           coalesce(sum(po_value_usd), 0) AS group_value
    FROM labels JOIN lines USING (po_number)
    GROUP BY group_id
)
SELECT * FROM labels JOIN totals USING (group_id)
