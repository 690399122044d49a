-- Stock followed by the intake batches it does not hold yet.
SELECT store_id, batch_id, row_seq, product_name, set_name, condition, quantity, lot FROM stock_rows
UNION ALL
SELECT store_id, batch_id, row_seq, product_name, set_name, condition, add_quantity, CAST(lot AS VARCHAR)
FROM intake_rows WHERE batch_id NOT IN (SELECT batch_id FROM stock_rows)
