WITH flows AS (
    SELECT DISTINCT ON (id) id, stime, service, srcip, dstip FROM train_flows
), numbered AS (
    SELECT *, row_number() OVER (ORDER BY stime NULLS FIRST, id NULLS FIRST) AS n FROM flows
)
SELECT id,
       CAST(count(*) OVER (PARTITION BY service, srcip ORDER BY n RANGE BETWEEN 99 PRECEDING AND CURRENT ROW) AS INTEGER) AS ct_srv_src,
       CAST(count(*) OVER (PARTITION BY dstip ORDER BY n RANGE BETWEEN 99 PRECEDING AND CURRENT ROW) AS INTEGER) AS ct_dst_ltm
FROM numbered
