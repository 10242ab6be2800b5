SELECT CAST(date_trunc('month', orderdate) AS DATE) AS month, fulfilment, saleschannel, shipservicelevel,
       count(*) AS lines, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units,
       count(*) FILTER (WHERE lower(orderstatus) = 'cancelled') AS cancelled_lines,
       CAST(count(*) FILTER (WHERE lower(orderstatus) = 'cancelled') AS DOUBLE) / count(*) AS cancel_share
FROM silver
WHERE orderdate IS NOT NULL
GROUP BY 1, 2, 3, 4
