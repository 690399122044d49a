-- Repeated scans of one product in a batch merged, null keys grouped.
SELECT batch_id, product_name, set_name, condition, sku_id, listing_price,
       CAST(coalesce(sum(add_quantity), 0) AS BIGINT) AS add_quantity, CAST(count(*) AS BIGINT) AS rows
FROM intake_rows GROUP BY batch_id, product_name, set_name, condition, sku_id, listing_price
