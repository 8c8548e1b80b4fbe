-- Sessions per user split by 30 minutes or more without changes.
WITH ev AS (SELECT DISTINCT ON (seq) * FROM record_events WHERE ingested <= ts + INTERVAL 6 HOUR),
g AS (SELECT *, CASE WHEN lag(ts) OVER (PARTITION BY "user" ORDER BY ts) IS NULL
                       OR ts - lag(ts) OVER (PARTITION BY "user" ORDER BY ts) >= INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS s
      FROM ev),
n AS (SELECT *, sum(s) OVER (PARTITION BY "user" ORDER BY ts ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT "user", min(ts) AS session_start, max(ts) AS session_end, count(*) AS n_events,
       count(DISTINCT (endpoint, record_pk)) AS n_records
FROM n GROUP BY "user", sid
