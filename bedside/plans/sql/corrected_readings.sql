-- Encounter times holding readings that differ under the merge's comparison.
SELECT cpmrn, encounter, vitalTimestamp,
       count(DISTINCT struct_pack(hn := CASE WHEN regexp_full_match(trim(HR), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(HR) AS DOUBLE) END, ht := CASE WHEN NOT coalesce(regexp_full_match(trim(HR), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'), false) AND trim(HR) <> '' THEN HR END, rn := CASE WHEN regexp_full_match(trim(RR), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(RR) AS DOUBLE) END, rt := CASE WHEN NOT coalesce(regexp_full_match(trim(RR), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'), false) AND trim(RR) <> '' THEN RR END)) AS versions,
       count(*) AS rows
FROM vitals_history
WHERE cpmrn IS NOT NULL AND encounter IS NOT NULL AND vitalTimestamp IS NOT NULL
GROUP BY cpmrn, encounter, vitalTimestamp
HAVING versions >= 2
