-- Declared result keys plus built-in log keys, a declared key hiding the built-in one.
WITH d AS (SELECT pk AS application_pk, unnest(results, recursive := true) FROM applications),
declared AS (SELECT application_pk, level, result_key, frontend_type, coalesce(optional, false) AS optional,
                    false AS builtin FROM d),
b AS (SELECT pk AS application_pk, 'analysis' AS level, k AS result_key, NULL::VARCHAR AS frontend_type,
             false AS optional, true AS builtin
      FROM applications, unnest(['command_log', 'command_err', 'command_script']) t(k))
SELECT * FROM declared
UNION ALL
SELECT * FROM b WHERE NOT EXISTS (SELECT 1 FROM declared x WHERE x.application_pk = b.application_pk
                                  AND x.level = b.level AND x.result_key = b.result_key)
