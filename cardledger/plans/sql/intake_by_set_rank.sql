-- Intake rows in filing order: set rank (unknown last), then row.
SELECT i.batch_id, i.row_seq,
       row_number() OVER (PARTITION BY i.batch_id ORDER BY r.set_rank ASC NULLS LAST, i.row_seq) AS position,
       r.set_rank, i.set_name, i.product_name, i.condition, i.add_quantity
FROM intake_rows i LEFT JOIN set_ranks r ON r.set_name = i.set_name
