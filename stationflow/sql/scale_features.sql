WITH snap AS (SELECT * FROM status_history QUALIFY row_number() OVER (PARTITION BY station_id, "timestamp" ORDER BY created_at, status_id) = 1),
r AS (SELECT station_id, "timestamp", docks_available::DOUBLE AS d, bikes_disabled::DOUBLE AS bd, docks_disabled::DOUBLE AS dd,
             row_number() OVER (ORDER BY "timestamp", station_id) - 1 AS pos, count(*) OVER () AS n FROM snap),
s AS (SELECT *, CASE WHEN pos < floor(n * 0.7::DOUBLE) THEN 'train'
                     WHEN pos < floor(n * 0.7::DOUBLE) + floor(n * 0.15::DOUBLE) THEN 'validation' ELSE 'test' END AS split FROM r),
st AS (SELECT avg(d) AS md, coalesce(nullif(stddev_pop(d), 0), 1) AS sd,
              avg(bd) AS mbd, coalesce(nullif(stddev_pop(bd), 0), 1) AS sbd,
              avg(dd) AS mdd, coalesce(nullif(stddev_pop(dd), 0), 1) AS sdd
       FROM s WHERE split = 'train')
SELECT station_id, "timestamp", split, (d - md) / sd AS docks_available, (bd - mbd) / sbd AS bikes_disabled,
       (dd - mdd) / sdd AS docks_disabled
FROM s, st
