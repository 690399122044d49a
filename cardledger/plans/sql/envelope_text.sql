-- Envelope text with an empty sender block and the page of each order within its run.
WITH s AS (SELECT DISTINCT * FROM ship_exports)
SELECT file_name, row_seq, run_id,
       row_number() OVER (PARTITION BY run_id ORDER BY row_seq, file_name) AS page,
       '' || chr(10) || '' || chr(10) || '' || chr(10) || chr(10) || chr(10) || chr(10)
       || chr(9) || chr(9) || chr(9) || coalesce(first_name, '') || ' ' || coalesce(last_name, '') || chr(10)
       || chr(9) || chr(9) || chr(9) || coalesce(address1, '') || ' ' || coalesce(address2, '') || chr(10)
       || chr(9) || chr(9) || chr(9) || coalesce(city, '') || ', ' || coalesce(state, '') || ' ' || coalesce(postal_code, '') AS text
FROM s
