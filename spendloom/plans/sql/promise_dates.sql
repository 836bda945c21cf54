SELECT project_id, CAST(row_number() OVER (PARTITION BY project_id ORDER BY expected_delivery_date) AS INT) AS date_rank,
       expected_delivery_date, count(*) AS mapping_count, sum(future_amount) AS future_amount
FROM $mapping_detail JOIN $split_mapped_amount s USING (mapping_id)
WHERE project_id IS NOT NULL AND expected_delivery_date IS NOT NULL AND s.future_amount > 0
GROUP BY project_id, expected_delivery_date
QUALIFY date_rank <= 10
