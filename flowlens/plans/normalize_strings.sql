-- Service text without surrounding spaces, tabs, carriage returns and line
-- feeds, lower-cased.
SELECT id, lower(trim(service, ' ' || chr(9) || chr(13) || chr(10))) AS service
FROM train_flows
