-- Heart and respiratory rate per encounter and hour; equal readings count once.
WITH numbers AS (
  SELECT DISTINCT cpmrn, encounter, vitalTimestamp,
    CASE WHEN regexp_full_match(trim(HR), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(HR) AS DOUBLE) END AS hr,
    CASE WHEN regexp_full_match(trim(RR), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(RR) AS DOUBLE) END AS rr
  FROM vitals_history
  WHERE cpmrn IS NOT NULL AND encounter IS NOT NULL AND vitalTimestamp IS NOT NULL
)
SELECT cpmrn, encounter, date_trunc('hour', vitalTimestamp) AS hour, count(*) AS readings,
  avg(hr) AS hr_mean, min(hr) AS hr_min, max(hr) AS hr_max, avg(rr) AS rr_mean, min(rr) AS rr_min, max(rr) AS rr_max
FROM numbers
WHERE hr IS NOT NULL OR rr IS NOT NULL
GROUP BY ALL
