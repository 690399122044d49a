-- Market price of each sku against the store's previous snapshot that listed it.
WITH first_rows AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY file_name, sku_id ORDER BY row_seq) AS rn FROM price_exports
  ) WHERE rn = 1
),
w AS (
  SELECT store_id, sku_id, snapshot_date, market_price,
         lag(snapshot_date) OVER (PARTITION BY store_id, sku_id ORDER BY snapshot_date) AS prev_date,
         lag(market_price) OVER (PARTITION BY store_id, sku_id ORDER BY snapshot_date) AS prev_price
  FROM first_rows
)
SELECT store_id, sku_id, snapshot_date, prev_date, prev_price, market_price,
       CAST(market_price - prev_price AS DECIMAL(13,4)) AS change
FROM w WHERE prev_date IS NOT NULL
