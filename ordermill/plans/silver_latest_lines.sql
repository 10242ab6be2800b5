SELECT orderid, sku, export_id, exported_at, orderdate, category, quantity, orderstatus
FROM (
  SELECT orderid, upper(sku) AS sku, export_id, exported_at, orderdate, category, quantity, orderstatus,
         row_number() OVER (PARTITION BY orderid, upper(sku)
                            ORDER BY exported_at DESC, export_id DESC, quantity DESC NULLS LAST,
                                     orderstatus ASC NULLS LAST,
                                     orderdate ASC NULLS LAST, category ASC NULLS LAST) AS rn
  FROM silver
  WHERE orderid IS NOT NULL AND sku IS NOT NULL
) AS ranked
WHERE rn = 1
