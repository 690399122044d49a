-- Shipping rows with exact repeats once.
SELECT DISTINCT file_name, row_seq, store_id, run_id, order_no, first_name, last_name, address1, address2,
       city, state, postal_code, country
FROM ship_exports
