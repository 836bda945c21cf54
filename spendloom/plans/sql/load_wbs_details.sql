WITH batches AS (
    (WITH wbs_reports AS (FROM wbs_reports WHERE first_seen <= DATE '2026-02-02')
     SELECT *, TIMESTAMPTZ '2026-02-02 06:00:00+00' AS loaded_at FROM $build_wbs_details)
    UNION ALL
    SELECT *, TIMESTAMPTZ '2026-03-02 06:00:00+00' FROM $build_wbs_details
)
SELECT * EXCLUDE (loaded_at), min(loaded_at) OVER same_number AS created_at, loaded_at AS updated_at
FROM batches
WINDOW same_number AS (PARTITION BY wbs_number)
QUALIFY loaded_at = max(loaded_at) OVER same_number
