-- Rates known before each dated blood gas report, and whether it breaks a bound.
WITH readings AS (
  SELECT DISTINCT cpmrn, encounter, vitalTimestamp AS t, CASE WHEN regexp_full_match(trim(HR), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(HR) AS DOUBLE) END AS hr, CASE WHEN regexp_full_match(trim(RR), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(RR) AS DOUBLE) END AS rr
  FROM vitals_history WHERE cpmrn IS NOT NULL AND encounter IS NOT NULL AND vitalTimestamp IS NOT NULL
),
known AS (SELECT * FROM readings WHERE hr IS NOT NULL OR rr IS NOT NULL),
reports AS (
  SELECT _id, CPMRN AS cpmrn, encounters AS encounter, i - 1 AS position, documents[i] AS report
  FROM (SELECT *, generate_subscripts(documents, 1) AS i FROM patients)
),
blood_gas AS (
  SELECT _id, cpmrn, encounter, position, report.reportedAt AS reported,
    coalesce(CASE WHEN regexp_full_match(trim(report.attributes['pH'].value), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(report.attributes['pH'].value) AS DOUBLE) END < 7.35, false) OR coalesce(CASE WHEN regexp_full_match(trim(report.attributes['HCO3'].value), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(report.attributes['HCO3'].value) AS DOUBLE) END < 20, false) AS isAbgAbnormal
  FROM reports WHERE report.label = 'ABG' AND report.reportedAt IS NOT NULL
),
joined AS (
  SELECT b.*, k.t, k.hr, k.rr, k.t >= b.reported - INTERVAL 6 HOURS AS recent, (epoch_us(k.t) - epoch_us(b.reported)) / 3.6e9 AS h
  FROM blood_gas b LEFT JOIN known k ON k.cpmrn = b.cpmrn AND k.encounter = b.encounter AND k.t < b.reported
)
SELECT _id, position::INT AS position, reported AS reportedAt,
  struct_extract(max(struct_pack(t := t, v := hr)) FILTER (hr IS NOT NULL), 'v') AS last_hr, max(t) FILTER (hr IS NOT NULL) AS last_hr_at,
  struct_extract(max(struct_pack(t := t, v := rr)) FILTER (rr IS NOT NULL), 'v') AS last_rr, max(t) FILTER (rr IS NOT NULL) AS last_rr_at,
  count(*) FILTER (recent) AS readings, avg(hr) FILTER (recent) AS hr_mean, avg(rr) FILTER (recent) AS rr_mean,
  CASE WHEN count(DISTINCT t) FILTER (recent AND hr IS NOT NULL) > 1 THEN round(regr_slope(hr, h) FILTER (recent), 6) END AS hr_slope,
  CASE WHEN count(DISTINCT t) FILTER (recent AND rr IS NOT NULL) > 1 THEN round(regr_slope(rr, h) FILTER (recent), 6) END AS rr_slope,
  isAbgAbnormal
FROM joined GROUP BY _id, position, reported, isAbgAbnormal
