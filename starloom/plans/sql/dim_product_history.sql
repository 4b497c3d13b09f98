WITH instants AS (
    SELECT product_id, product_name, category_id, updated_at AS instant
    FROM product_versions WHERE replaced_at IS DISTINCT FROM updated_at
    UNION
    SELECT p.product_id, p.product_name, p.category_id, c.updated_at
    FROM product_versions p JOIN category_versions c USING (category_id)
    WHERE c.updated_at > p.updated_at AND (p.replaced_at IS NULL OR c.updated_at < p.replaced_at)
),
states AS (
    SELECT product_id, instant,
           {'product_name': trim(product_name, ' '), 'category_id': i.category_id,
            'category_name': coalesce(trim(category_name, ' '), 'Uncategorized')} AS state
    FROM instants i
    LEFT JOIN category_versions c
      ON c.category_id = i.category_id AND c.updated_at <= instant AND coalesce(c.replaced_at, 'infinity') > instant
),
starts AS (
    FROM states QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY product_id ORDER BY instant)
)
SELECT product_id, state.*, instant AS valid_from,
       lead(instant) OVER (PARTITION BY product_id ORDER BY instant) AS valid_to, valid_to IS NULL AS is_current
FROM starts
