-- Site-visit-type lookup after a first load: every form row, keyed by form id.
SELECT CAST(row_number() OVER (ORDER BY form_id) - 1 AS BIGINT) AS site_visit_type_sk,
       form_name AS site_visit_type_name, DATE '1900-01-01' AS row_effective_date,
       DATE '2999-12-31' AS row_expiration_date, 'etl' AS last_update_user, 'FORMAPP' AS src_system_code,
       CAST(1 AS BIGINT) AS insert_batch_sk, CAST(-1 AS BIGINT) AS update_batch_sk
FROM visit_form
WHERE form_name IS NULL OR lower(rtrim(form_name)) <> 'default site visit type'
UNION ALL
SELECT -1, 'DEFAULT SITE VISIT TYPE', DATE '1900-01-01', DATE '2999-12-31', 'etl', '', -1, -1
