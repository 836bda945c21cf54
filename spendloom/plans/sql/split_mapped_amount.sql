SELECT mapping_id, mapped_amount, coalesce(cost_impact_pct, 0.6) AS share, cost_impact_pct IS NULL AS used_fallback,
       CAST(floor(CAST(mapped_amount AS DECIMAL(24, 2)) * share * 100 + 0.5) * 0.01 AS DECIMAL(18, 2)) AS actual_amount,
       CAST(floor(CAST(mapped_amount AS DECIMAL(24, 2)) * (1 - share) * 100 + 0.5) * 0.01 AS DECIMAL(18, 2)) AS future_amount
FROM $mapping_detail
