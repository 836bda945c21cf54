SELECT 'days_since_load' AS signal_name, DATE '2026-03-02' - CAST(make_timestamp(epoch_us(max(updated_at))) AS DATE) AS observed,
       coalesce(observed > 7, true) AS is_stale
FROM stored_lines
UNION ALL SELECT 'lines_never_validated', count(*), count(*) > 0 FROM $kept_lines ANTI JOIN stored_lines USING (po_line_id)
UNION ALL SELECT 'open_lines_without_share', count(*), count(*) > 0 FROM $line_open_balances WHERE cost_impact_pct IS NULL
