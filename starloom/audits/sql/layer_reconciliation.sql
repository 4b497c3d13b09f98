WITH stages (source_table, current_rows, valid_rows, in_fact_rows) AS (
    VALUES ('src_orders', (SELECT count(*) FROM current_orders), (SELECT count(*) FROM valid_orders),
            (SELECT count(DISTINCT order_id) FROM lines)),
           ('src_order_items', (SELECT count(*) FROM current_items), (SELECT count(*) FROM valid_items),
            (SELECT count(*) FROM lines)),
           ('src_payments', (SELECT count(*) FROM current_payments), (SELECT count(*) FROM valid_payments),
            (SELECT count(*) FROM valid_payments SEMI JOIN lines USING (order_id)))
)
SELECT source_table, count(r.source_table) AS source_rows,
       count(r.source_table) FILTER (id IS NULL OR updated_at IS NULL) AS unloadable_rows,
       count(id) FILTER (updated_at IS NOT NULL) - current_rows AS superseded_rows,
       current_rows - valid_rows AS invalid_rows, valid_rows - in_fact_rows AS unmatched_rows, in_fact_rows
FROM stages LEFT JOIN source_rows r USING (source_table)
GROUP BY source_table, current_rows, valid_rows, in_fact_rows
