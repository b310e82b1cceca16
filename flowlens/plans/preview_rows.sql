-- The five training flows with the smallest ids.
SELECT * FROM train_flows ORDER BY id LIMIT 5
