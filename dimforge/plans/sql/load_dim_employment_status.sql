-- Employment-status lookup after a first load: one member per text key, keyed ascending.
WITH labels AS (
  SELECT lower(rtrim(type)) AS k, min(type) AS employment_status_desc FROM employee_event GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY k NULLS FIRST) - 1 AS BIGINT) AS employment_status_sk,
       employment_status_desc, DATE '1900-01-01' AS row_effective_date, DATE '2999-12-31' AS row_expiration_date,
       'etl' AS last_update_user, 'FMS' AS src_system_code, CAST(1 AS BIGINT) AS insert_batch_sk,
       CAST(-1 AS BIGINT) AS update_batch_sk
FROM labels
UNION ALL
SELECT -1, 'DEFAULT EMPLOYMENT STATUS', DATE '1900-01-01', DATE '2999-12-31', 'etl', '', -1, -1
