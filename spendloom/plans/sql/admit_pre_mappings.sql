WITH requests AS (
    SELECT project_id, CAST(place AS INT) AS request_position, request.*, coalesce(request.expires_in_days, 90) AS days
    FROM (SELECT project_id, unnest(rule_requests) AS request, generate_subscripts(rule_requests, 1) AS place FROM projects)
),
targeted AS (
    SELECT *, (SELECT min(cost_breakdown_id) FROM cost_breakdown b
               WHERE b.project_id = q.project_id AND b.spend_type = q.spend_type AND b.spend_sub_category = q.spend_sub_category) AS target
    FROM requests q
),
screened AS (
    SELECT *,
           CASE WHEN pr_number IS NULL OR length(pr_number) NOT BETWEEN 1 AND 20 OR pr_line < 1 OR days NOT BETWEEN 1 AND 365 THEN 'invalid'
                WHEN pr_number IN (SELECT pr_number FROM $unmapped_lines) THEN 'has_unmapped_lines'
                WHEN target IS NULL THEN 'no_budget_line'
                WHEN EXISTS (FROM pr_pre_mappings r WHERE r.pr_number = q.pr_number
                             AND (r.pr_line = q.pr_line OR (rule_status = 'active' AND r.pr_line IS NULL AND q.pr_line IS NULL)))
                    THEN 'duplicate' END AS refusal
    FROM targeted q
),
judged AS (
    SELECT *, coalesce(refusal, if(row_number() OVER (PARTITION BY refusal, pr_number, pr_line ORDER BY project_id, request_position) = 1,
                                   'accepted', 'duplicate')) AS outcome
    FROM screened
)
SELECT project_id, request_position, pr_number, pr_line, outcome, if(outcome = 'accepted', target, NULL) AS cost_breakdown_id,
       if(outcome = 'accepted', TIMESTAMPTZ '2026-03-02 06:00:00+00' + to_hours(24 * days), NULL) AS expires_at
FROM judged
