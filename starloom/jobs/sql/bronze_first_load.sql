SELECT * EXCLUDE (replaced_at) FROM current_items WHERE updated_at > TIMESTAMPTZ '1900-01-01 00:00:00+00'
