-- New readings stamped with their encounter's latest flag.
WITH snap AS (
    SELECT CPMRN AS cpmrn, encounters AS encounter, hospitalName, unitName, bedNo,
           v.daysHR AS HR, v.daysRR AS RR, v.timestamp AS vitalTimestamp, ICUAdmitDate AS admissionTime,
           false AS isChosenForExperiment, false AS isDischarged
    FROM (SELECT *, unnest(vitals) AS v FROM patients WHERE isCurrentlyAdmitted)
    WHERE v.isVerified AND (v.daysHR IS NOT NULL OR v.daysRR IS NOT NULL)
),
keyed_snap AS (
    SELECT *, CASE WHEN regexp_full_match(trim(HR), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(HR) AS DOUBLE) END AS hn, CASE WHEN NOT coalesce(regexp_full_match(trim(HR), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'), false) AND trim(HR) <> '' THEN HR END AS ht, CASE WHEN regexp_full_match(trim(RR), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(RR) AS DOUBLE) END AS rn, CASE WHEN NOT coalesce(regexp_full_match(trim(RR), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'), false) AND trim(RR) <> '' THEN RR END AS rt
    FROM snap WHERE cpmrn IS NOT NULL AND encounter IS NOT NULL
),
keyed_hist AS (
    SELECT cpmrn, encounter, vitalTimestamp, CASE WHEN regexp_full_match(trim(HR), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(HR) AS DOUBLE) END AS hn, CASE WHEN NOT coalesce(regexp_full_match(trim(HR), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'), false) AND trim(HR) <> '' THEN HR END AS ht, CASE WHEN regexp_full_match(trim(RR), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(RR) AS DOUBLE) END AS rn, CASE WHEN NOT coalesce(regexp_full_match(trim(RR), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'), false) AND trim(RR) <> '' THEN RR END AS rt
    FROM vitals_history WHERE cpmrn IS NOT NULL AND encounter IS NOT NULL
),
fresh AS (
    SELECT s.* EXCLUDE (hn, ht, rn, rt)
    FROM keyed_snap s
    WHERE NOT EXISTS (
        SELECT 1 FROM keyed_hist h
        WHERE h.cpmrn = s.cpmrn AND h.encounter = s.encounter
          AND h.vitalTimestamp IS NOT DISTINCT FROM s.vitalTimestamp
          AND h.hn IS NOT DISTINCT FROM s.hn AND h.ht IS NOT DISTINCT FROM s.ht
          AND h.rn IS NOT DISTINCT FROM s.rn AND h.rt IS NOT DISTINCT FROM s.rt)
),
latest AS (
    SELECT cpmrn, encounter, isChosenForExperiment, vitalTimestamp AS latest_reading_at
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY cpmrn, encounter
            ORDER BY vitalTimestamp DESC NULLS LAST, CASE WHEN isChosenForExperiment THEN 2 WHEN NOT isChosenForExperiment THEN 1 ELSE 0 END DESC) AS rn
        FROM vitals_history
        WHERE cpmrn IS NOT NULL AND encounter IS NOT NULL
    )
    WHERE rn = 1
),
inherited AS (
    SELECT f.cpmrn, f.encounter, f.hospitalName, f.unitName, f.bedNo, f.HR, f.RR, f.vitalTimestamp,
           f.admissionTime,
           CASE WHEN l.cpmrn IS NULL THEN false ELSE l.isChosenForExperiment END AS isChosenForExperiment,
           false AS isDischarged
    FROM fresh f LEFT JOIN latest l ON l.cpmrn = f.cpmrn AND l.encounter = f.encounter
)
SELECT * FROM inherited
