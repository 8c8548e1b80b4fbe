-- One signature analysis per individual: create, keep, replace or error.
WITH e AS (SELECT * FROM experiments QUALIFY row_number() OVER (PARTITION BY pk ORDER BY modified DESC) = 1),
s AS (SELECT * FROM samples QUALIFY row_number() OVER (PARTITION BY pk ORDER BY modified DESC) = 1),
i AS (SELECT * FROM individuals QUALIFY row_number() OVER (PARTITION BY pk ORDER BY modified DESC) = 1),
a AS (SELECT * FROM analyses QUALIFY row_number() OVER (PARTITION BY pk ORDER BY modified DESC) = 1),
es AS (SELECT e.pk, s.individual_pk, s.category, e.technique.category AS tc FROM e LEFT JOIN s ON s.pk = e.sample_pk),
w AS (SELECT individual_pk, list_sort(list(DISTINCT pk)) AS targets FROM es
      WHERE category = 'TUMOR' AND tc = 'DNA' AND individual_pk IN (SELECT pk FROM i) GROUP BY individual_pk),
own AS (SELECT a.pk, count(DISTINCT es.individual_pk) AS n, count(*) FILTER (es.individual_pk IS NULL) AS miss,
               min(es.individual_pk) AS ind
        FROM a, unnest(list_distinct(a.targets)) u(x) LEFT JOIN es ON es.pk = u.x
        WHERE a.application_pk = 11 GROUP BY a.pk),
st AS (SELECT own.ind, count(*) AS ns, min(own.pk) AS apk FROM own WHERE n = 1 AND miss = 0 GROUP BY own.ind)
SELECT w.individual_pk,
       CASE WHEN st.ns >= 2 THEN 'error' WHEN st.ns IS NULL THEN 'create'
            WHEN list_sort(list_distinct(a.targets)) = w.targets AND len(coalesce(a."references", [])) = 0 THEN 'keep'
            ELSE 'replace' END AS action, st.apk AS analysis_pk, w.targets
FROM w LEFT JOIN st ON st.ind = w.individual_pk LEFT JOIN a ON a.pk = st.apk
