-- Per (name, 60-second window): rows and exact half-up means of five measures.
WITH obs AS (
  SELECT name AS location,
         to_timestamp((epoch_us(datetime) // 60000000) * 60) AS datetime, *
         EXCLUDE (datetime, name)
  FROM observations WHERE datetime IS NOT NULL
), s AS (
  SELECT location, datetime, count(*) AS rows,
         CAST(sum(pressure) * 100 AS HUGEINT) AS p, count(pressure) AS np,
         CAST(sum(humidity) * 100 AS HUGEINT) AS h, count(humidity) AS nh,
         CAST(sum(wind_speed) * 100 AS HUGEINT) AS w, count(wind_speed) AS nw,
         CAST(sum(clouds_all) * 100 AS HUGEINT) AS c, count(clouds_all) AS nc,
         CAST(sum(visibility) * 100 AS HUGEINT) AS v, count(visibility) AS nv
  FROM obs GROUP BY ALL
)
SELECT location, datetime, rows,
       CAST(CAST(CASE WHEN p >= 0 THEN (2*p*10000 + np) // (2*np) ELSE -((2*(-p)*10000 + np) // (2*np)) END AS DECIMAL(38,0)) * 0.000001 AS DECIMAL(16,6)) AS avg_pressure,
       CAST(CAST(CASE WHEN h >= 0 THEN (2*h*10000 + nh) // (2*nh) ELSE -((2*(-h)*10000 + nh) // (2*nh)) END AS DECIMAL(38,0)) * 0.000001 AS DECIMAL(16,6)) AS avg_humidity,
       CAST(CAST(CASE WHEN w >= 0 THEN (2*w*10000 + nw) // (2*nw) ELSE -((2*(-w)*10000 + nw) // (2*nw)) END AS DECIMAL(38,0)) * 0.000001 AS DECIMAL(16,6)) AS avg_wind_speed,
       CAST(CAST(CASE WHEN c >= 0 THEN (2*c*10000 + nc) // (2*nc) ELSE -((2*(-c)*10000 + nc) // (2*nc)) END AS DECIMAL(38,0)) * 0.000001 AS DECIMAL(16,6)) AS avg_clouds,
       CAST(CAST(CASE WHEN v >= 0 THEN (2*v*10000 + nv) // (2*nv) ELSE -((2*(-v)*10000 + nv) // (2*nv)) END AS DECIMAL(38,0)) * 0.000001 AS DECIMAL(16,6)) AS avg_visibility
FROM s
