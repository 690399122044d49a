-- Intake rows as stock: mail rows priced against a low of 0.01, quantity total, else received, else 0.
WITH s AS (
  SELECT *, CASE WHEN source = 'mail' THEN CAST(0.01 AS DECIMAL(12,4)) ELSE low_price END AS low,
         coalesce(total_quantity, add_quantity, 0) AS q
  FROM intake_rows
),
b AS (
  SELECT *, CASE WHEN market_price IS NULL AND low IS NULL THEN 100
                 WHEN market_price IS NULL THEN low WHEN low IS NULL THEN market_price
                 WHEN market_price >= low THEN market_price ELSE low END AS base
  FROM s
)
SELECT batch_id, row_seq, store_id, sku_id, product_name, set_name, condition, add_quantity AS quantity, lot,
       CAST(round_even(CASE WHEN base + 0.06 - 0.01 * q < 0.01 THEN 0.01 ELSE base + 0.06 - 0.01 * q END, 2) AS DECIMAL(18,2)) AS new_price
FROM b
