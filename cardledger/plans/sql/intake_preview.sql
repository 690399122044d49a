-- First nine rows of each intake batch.
SELECT * FROM (
  SELECT batch_id, row_number() OVER (PARTITION BY batch_id ORDER BY row_seq) AS position, row_seq,
         add_quantity, set_name, product_name
  FROM intake_rows
) WHERE position <= 9
