-- Catalog positions of each test flow's categories; null outside the catalog.
SELECT t.id,
       (SELECT position FROM feature_catalog c WHERE c.source_column = 'proto' AND c.category = t.proto) AS proto_position,
       (SELECT position FROM feature_catalog c WHERE c.source_column = 'service' AND c.category = t.service) AS service_position,
       (SELECT position FROM feature_catalog c WHERE c.source_column = 'state' AND c.category = t.state) AS state_position
FROM test_flows t
