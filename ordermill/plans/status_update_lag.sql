WITH events AS (
  SELECT DISTINCT ON (update_id) source, changed_at, received_at
  FROM status_updates
), lagged AS (
  SELECT source, (epoch_us(received_at) - epoch_us(changed_at)) // 1000000 AS lag
  FROM events
), ranked AS (
  SELECT source, lag,
         row_number() OVER (PARTITION BY source ORDER BY lag) AS rn,
         count(*) OVER (PARTITION BY source) AS n
  FROM lagged
)
SELECT
  source,
  max(n) AS events,
  CAST(max(lag) FILTER (WHERE rn = (n + 1) // 2) AS BIGINT) AS p50_lag_seconds,
  CAST(max(lag) FILTER (WHERE rn = (n * 95 + 99) // 100) AS BIGINT) AS p95_lag_seconds,
  CAST(max(lag) AS BIGINT) AS max_lag_seconds,
  count(*) FILTER (WHERE lag > 86400) AS late_events
FROM ranked
GROUP BY source
