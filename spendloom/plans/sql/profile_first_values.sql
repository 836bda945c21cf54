WITH cells AS (
    UNPIVOT reservations ON COLUMNS(* EXCLUDE (source_seq, file_modified_at, open_qty, open_value)) INTO NAME column_name VALUE sample_value
)
SELECT column_name, CAST(row_number() OVER (PARTITION BY column_name ORDER BY min(source_seq)) AS INT) AS sample_rank,
       sample_value, min(source_seq) AS first_source_seq
FROM cells
GROUP BY column_name, sample_value
QUALIFY sample_rank <= 10
