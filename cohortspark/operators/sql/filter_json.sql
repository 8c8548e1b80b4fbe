-- Experiments whose custom field library_kit is null or absent.
WITH e AS (SELECT * FROM experiments QUALIFY row_number() OVER (PARTITION BY pk ORDER BY modified DESC) = 1),
k AS (SELECT pk, system_id,
        coalesce(json_valid(custom_fields) AND json_type(custom_fields) = 'OBJECT'
                 AND json_exists(custom_fields, '$.library_kit'), false) AS has_key,
        CASE WHEN json_valid(custom_fields) AND json_type(custom_fields) = 'OBJECT'
             THEN json_type(custom_fields, '$.library_kit') END AS t
      FROM e)
SELECT pk, system_id, has_key FROM k WHERE NOT has_key OR t = 'NULL'
