-- Incident-type lookup after a first load: one member per folded subject title, keyed ascending.
WITH labels AS (
  SELECT lower(rtrim(title)) AS k, min(title) AS incident_type_desc FROM subjectbase GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY k NULLS FIRST) - 1 AS BIGINT) AS incident_type_sk, incident_type_desc,
       CAST(NULL AS VARCHAR) AS incident_type_subtype_desc,
       DATE '1900-01-01' AS row_effective_date, DATE '2999-12-31' AS row_expiration_date,
       'etl' AS last_update_user, 'CRM' AS src_system_code, CAST(1 AS BIGINT) AS insert_batch_sk,
       CAST(-1 AS BIGINT) AS update_batch_sk
FROM labels
UNION ALL
SELECT -1, 'DEFAULT INCIDENT TYPE', 'DEFAULT', DATE '1900-01-01', DATE '2999-12-31', 'etl', '', -1, -1
