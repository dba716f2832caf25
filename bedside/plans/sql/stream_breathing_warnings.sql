-- Readings with a rate of 30 or more that is at least 10 above one of the six hours before.
-- Places can differ between captures, so any_value stands for all of them.
WITH readings AS (
  SELECT CPMRN AS cpmrn, encounters AS encounter, v."timestamp" AS vitalTimestamp,
         CASE WHEN regexp_full_match(trim(v.daysRR), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(trim(v.daysRR) AS DOUBLE) END AS rr,
         any_value(hospitalName) AS hospitalName, any_value(unitName) AS unitName, any_value(bedNo) AS bedNo
  FROM (SELECT *, unnest(vitals) AS v FROM census_snapshots)
  WHERE v.isVerified AND CPMRN IS NOT NULL AND encounters IS NOT NULL AND v."timestamp" IS NOT NULL
  GROUP BY ALL
)
SELECT cpmrn, encounter, vitalTimestamp, rr, hospitalName, unitName, bedNo
FROM readings AS fast
WHERE rr >= 30 AND EXISTS (
  FROM readings AS earlier
  WHERE earlier.cpmrn = fast.cpmrn AND earlier.encounter = fast.encounter AND earlier.rr <= fast.rr - 10
    AND earlier.vitalTimestamp < fast.vitalTimestamp AND earlier.vitalTimestamp >= fast.vitalTimestamp - INTERVAL 6 HOURS)
