-- Per file and set of regular cards: value and count of priced cards, all and above 0.20.
SELECT file_name, set_name, any_value(store_id) AS store_id, any_value(snapshot_date) AS snapshot_date,
       CAST(coalesce(sum(market_price), 0) AS DECIMAL(22,4)) AS total_value,
       CAST(count(market_price) AS BIGINT) AS priced_cards,
       CAST(coalesce(sum(CASE WHEN market_price > 0.20 THEN market_price END), 0) AS DECIMAL(22,4)) AS above_value,
       CAST(count(CASE WHEN market_price > 0.20 THEN market_price END) AS BIGINT) AS above_cards
FROM price_exports
WHERE product_name IS NOT NULL
  AND strpos(product_name, 'Borderless') = 0 AND strpos(product_name, 'Showcase') = 0
  AND strpos(product_name, 'Extended Art') = 0
GROUP BY file_name, set_name
