WITH per_run AS (
  SELECT _pipeline_run_id AS run_id, count(*) AS row_count, count(COLUMNS('^(nu|fc|ts|cd|ct|vr)_'))
  FROM ventas_bronze GROUP BY 1),
cells AS (
  SELECT run_id, column_name, row_count, row_count - filled AS null_rows,
         sum(row_count) OVER (PARTITION BY column_name) AS all_rows,
         sum(row_count - filled) OVER (PARTITION BY column_name) AS all_nulls
  FROM per_run UNPIVOT (filled FOR column_name IN (COLUMNS(* EXCLUDE (run_id, row_count)))))
SELECT run_id, column_name, row_count, null_rows, null_rows / row_count AS null_share,
       (all_nulls - null_rows) / nullif(all_rows - row_count, 0) AS usual_null_share,
       coalesce(null_share - usual_null_share >= 0.2 AND pow(null_share - usual_null_share, 2)
                >= 25 * all_nulls / all_rows * (all_rows - all_nulls) / row_count / (all_rows - row_count),
                false) AS suspicious
FROM cells
