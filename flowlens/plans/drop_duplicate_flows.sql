-- One row of each group of training rows equal in every column.
SELECT DISTINCT * FROM train_flows
