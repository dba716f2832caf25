-- Latest valid HR and RR per encounter.
WITH n AS (
    SELECT cpmrn, encounter, vitalTimestamp, CASE WHEN regexp_full_match(trim(HR), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(HR) AS DOUBLE) END AS hr, CASE WHEN regexp_full_match(trim(RR), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(RR) AS DOUBLE) END AS rr
    FROM vitals_history
    WHERE cpmrn IS NOT NULL AND encounter IS NOT NULL
),
t AS (
    SELECT cpmrn, encounter,
           max(vitalTimestamp) FILTER (WHERE hr IS NOT NULL) AS hr_at,
           max(vitalTimestamp) FILTER (WHERE rr IS NOT NULL) AS rr_at
    FROM n GROUP BY cpmrn, encounter
)
SELECT t.cpmrn, t.encounter, t.hr_at,
       (SELECT max(n.hr) FROM n WHERE n.cpmrn = t.cpmrn AND n.encounter = t.encounter
          AND n.hr IS NOT NULL AND n.vitalTimestamp IS NOT DISTINCT FROM t.hr_at) AS hr,
       t.rr_at,
       (SELECT max(n.rr) FROM n WHERE n.cpmrn = t.cpmrn AND n.encounter = t.encounter
          AND n.rr IS NOT NULL AND n.vitalTimestamp IS NOT DISTINCT FROM t.rr_at) AS rr
FROM t
