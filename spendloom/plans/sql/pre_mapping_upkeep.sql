WITH gains AS (SELECT rule_id, count(*) AS gained FROM $match_pre_mappings GROUP BY ALL),
counts AS (
    SELECT rule_id, count(*) FILTER (requires_confirmation) AS pending, count(*) FILTER (NOT requires_confirmation) AS confirmed
    FROM po_mappings GROUP BY ALL
)
SELECT rule_id,
       if(rule_status = 'active' AND expires_at < TIMESTAMPTZ '2026-03-02 06:00:00+00', 'expired', rule_status) AS rule_status,
       coalesce(gained, 0) AS matched_count,
       if(gained > 0, gained + coalesce(pending, 0), pending_confirmation_count) AS pending_confirmation_count,
       if(gained > 0, coalesce(confirmed, 0), confirmed_count) AS confirmed_count
FROM pr_pre_mappings LEFT JOIN gains USING (rule_id) LEFT JOIN counts USING (rule_id)
