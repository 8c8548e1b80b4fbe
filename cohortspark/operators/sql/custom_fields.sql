-- Custom source shadowing the built-in one, and the xenograft flag as JSON text.
WITH s AS (SELECT * FROM samples QUALIFY row_number() OVER (PARTITION BY pk ORDER BY modified DESC) = 1),
o AS (SELECT *, coalesce(json_valid(custom_fields) AND json_type(custom_fields) = 'OBJECT', false) AS is_obj FROM s)
SELECT pk, source,
       CASE WHEN is_obj AND json_exists(custom_fields, '$.source') THEN
              CASE json_type(custom_fields, '$.source') WHEN 'NULL' THEN NULL WHEN 'VARCHAR'
                   THEN json_extract_string(custom_fields, '$.source') ELSE json_extract(custom_fields, '$.source')::VARCHAR END
            ELSE source END AS source_effective,
       CASE WHEN is_obj AND json_exists(custom_fields, '$.is_pdx') THEN json_extract(custom_fields, '$.is_pdx')::VARCHAR END AS is_pdx,
       coalesce(is_obj AND json_exists(custom_fields, '$.source'), false) AS shadowed
FROM o
