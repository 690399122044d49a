-- Card keys listed two or more times in one pricing file.
SELECT file_name, product_name, set_name, condition, any_value(store_id) AS store_id,
       CAST(count(*) AS BIGINT) AS rows, list_sort(list_distinct(list(sku_id))) AS sku_ids,
       min(row_seq) AS first_row
FROM price_exports
GROUP BY file_name, product_name, set_name, condition
HAVING count(*) >= 2
