-- Direct channel: a base under 3 is doubled, otherwise 1.27 is added; then the live markup.
WITH b AS (
  SELECT file_name, row_seq, store_id, sku_id, coalesce(total_quantity, 0) AS q,
         CASE WHEN market_price IS NULL AND low_price IS NULL THEN 100
              WHEN market_price IS NULL THEN low_price
              WHEN low_price IS NULL THEN market_price
              WHEN market_price >= low_price THEN market_price ELSE low_price END AS base
  FROM price_exports
),
u AS (SELECT *, CASE WHEN base < 3 THEN base * 2 ELSE base + 1.27 END AS up FROM b)
SELECT file_name, row_seq, store_id, sku_id,
       CAST(round_even(CASE WHEN up + 0.06 - 0.01 * q < 0.01 THEN 0.01 ELSE up + 0.06 - 0.01 * q END, 2) AS DECIMAL(18,2)) AS direct_price
FROM u
