WITH unpriced AS (SELECT *, DATE '2026-03-02' AS snapshot_date FROM $exposed_lines)
SELECT * FROM $aged_exposures
