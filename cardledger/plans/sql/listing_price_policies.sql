-- Live policy: base = the higher known price, 100 when both are missing; 0.06 markup, one
-- cent off per unit, floor 0.01. Test policy: 100 when either is missing; 0.05 markup, floor 0.03.
WITH b AS (
  SELECT file_name, row_seq, store_id, sku_id, coalesce(total_quantity, 0) AS q,
         CASE WHEN market_price IS NULL AND low_price IS NULL THEN 100
              WHEN market_price IS NULL THEN low_price
              WHEN low_price IS NULL THEN market_price
              WHEN market_price >= low_price THEN market_price ELSE low_price END AS live_base,
         CASE WHEN market_price IS NULL OR low_price IS NULL THEN 100
              WHEN market_price >= low_price THEN market_price ELSE low_price END AS test_base
  FROM price_exports
)
SELECT file_name, row_seq, store_id, sku_id,
       CAST(round_even(CASE WHEN live_base + 0.06 - 0.01 * q < 0.01 THEN 0.01 ELSE live_base + 0.06 - 0.01 * q END, 2) AS DECIMAL(18,2)) AS live_price,
       CAST(round_even(CASE WHEN test_base + 0.05 < 0.03 THEN 0.03 ELSE test_base + 0.05 END, 2) AS DECIMAL(18,2)) AS test_price
FROM b
