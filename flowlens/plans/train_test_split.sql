-- Side of each training flow: test when the first eight hex digits of
-- md5('42:<id>') are below 33333333 (a fifth of the range).
SELECT id, CASE WHEN substr(md5('42:' || CAST(id AS VARCHAR)), 1, 8) < '33333333'
                THEN 'test' ELSE 'train' END AS side
FROM train_flows
