-- Each budget line with the two latest version numbers of its project, and its entries in each.
WITH versions AS (
    SELECT DISTINCT project_id, v.version_id, v.version_number,
           dense_rank() OVER (PARTITION BY project_id ORDER BY v.version_number DESC) AS recency
    FROM (SELECT project_id, unnest(forecast_versions) AS v FROM projects)
    WHERE v.version_number IS NOT NULL
),
numbers AS (
    SELECT project_id, max(version_number) AS new_version, max(version_number) FILTER (recency = 2) AS old_version
    FROM versions GROUP BY ALL
),
costs AS (
    SELECT cost_breakdown_id, count(*) AS entries,
           sum(f.forecasted_cost) FILTER (recency = 1) AS new_cost, sum(f.forecasted_cost) FILTER (recency = 2) AS old_cost
    FROM (SELECT cost_breakdown_id, project_id, unnest(forecasts) AS f FROM cost_breakdown) e
    JOIN versions v ON v.project_id = e.project_id AND v.version_id = f.version_id AND recency <= 2
    GROUP BY ALL
)
SELECT * FROM cost_breakdown LEFT JOIN numbers USING (project_id) LEFT JOIN costs USING (cost_breakdown_id)
