SELECT *,
       CASE WHEN valid_from >= (FROM cutoff) THEN 'opened' WHEN valid_to >= (FROM cutoff) THEN 'closed' ELSE 'kept' END AS merge_action
FROM customer_periods
