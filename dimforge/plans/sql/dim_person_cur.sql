-- Current person versions after a first load: rows that expire on 2999-12-31.
SELECT * FROM (
SELECT CAST(row_number() OVER (ORDER BY id, givenname NULLS FIRST, familyname NULLS FIRST,
                               CAST(CAST(birthdate AS DATE) AS TIMESTAMP) NULLS FIRST) - 1 AS BIGINT) AS person_sk,
       id AS fms_person_id, givenname AS first_name, familyname AS last_name,
       CAST(CAST(birthdate AS DATE) AS TIMESTAMP) AS date_of_birth,
       DATE '1900-01-01' AS row_effective_date, DATE '2999-12-31' AS row_expiration_date,
       'etl' AS last_update_user, 'FMS' AS src_system_code, CAST(1 AS BIGINT) AS insert_batch_sk,
       CAST(-1 AS BIGINT) AS update_batch_sk
FROM person
UNION ALL
SELECT -1, -1, 'DEFAULT PERSON', 'DEFAULT PERSON', NULL, DATE '1900-01-01', DATE '2999-12-31', 'etl', '', -1, -1
) WHERE row_expiration_date = DATE '2999-12-31'
