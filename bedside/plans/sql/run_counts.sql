-- The counts the jobs report for one roster run and one history update.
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
picks AS (
    SELECT hospitalName, unitName, bedNo, min(_id) AS _id
    FROM patients
    WHERE hospitalName IS NOT NULL AND unitName IS NOT NULL AND bedNo IS NOT NULL
    GROUP BY hospitalName, unitName, bedNo
)
SELECT (SELECT count(*) FROM bed_roster) AS roster_rows,
       (SELECT count(*) FROM bed_roster r JOIN picks k
          ON r.hospital_name = k.hospitalName AND r.unit_name = k.unitName AND r.bed_no = k.bedNo) AS roster_matched,
       (SELECT count(*) FROM snap) AS snapshot_rows,
       (SELECT count(*) FROM snap WHERE cpmrn IS NULL OR encounter IS NULL) AS rejected_rows,
       (SELECT count(*) FROM fresh) AS rows_added,
       (SELECT count(*) FROM vitals_history) + (SELECT count(*) FROM fresh) AS history_rows,
       (SELECT count(*) FROM (SELECT DISTINCT cpmrn, encounter FROM vitals_history h
                              WHERE cpmrn IS NOT NULL AND encounter IS NOT NULL
                                AND NOT EXISTS (SELECT 1 FROM snap s WHERE s.cpmrn = h.cpmrn AND s.encounter = h.encounter))
       ) AS discharged_encounters
