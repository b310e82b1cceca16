-- The training flows without the stale proto_index column.
SELECT * EXCLUDE (proto_index) FROM train_flows
