-- Mean respiratory rate six hours before and after the orders that match each keyword.
WITH readings AS (
  SELECT DISTINCT cpmrn, encounter, vitalTimestamp AS t, CASE WHEN regexp_full_match(trim(HR), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(HR) AS DOUBLE) END AS hr, CASE WHEN regexp_full_match(trim(RR), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(RR) AS DOUBLE) END AS rr
  FROM vitals_history WHERE cpmrn IS NOT NULL AND encounter IS NOT NULL AND vitalTimestamp IS NOT NULL
),
keywords AS (SELECT unnest(['nebulizer', 'NIV', 'o2 face mask', 'nasal cannula', 'salbutamol', 'formetarol', 'inhalational hydrocortisone', 'aspirin', 'sodium bicarb infusion', 'soda bicarb', 'bicarb infusion', 'lasix', 'furosemide', 'intercostal drainage tube', 'insulin infusion']) AS keyword),
orders AS (
  SELECT CPMRN AS cpmrn, encounters AS encounter, _id, 1 AS kind, i, orders.active.medications[i].name AS text, orders.active.medications[i].createdAt AS asked FROM (SELECT *, generate_subscripts(orders.active.medications, 1) AS i FROM patients)
  UNION ALL SELECT CPMRN AS cpmrn, encounters AS encounter, _id, 2 AS kind, i, orders.active.labs[i].investigation AS text, orders.active.labs[i].createdAt AS asked FROM (SELECT *, generate_subscripts(orders.active.labs, 1) AS i FROM patients)
  UNION ALL SELECT CPMRN AS cpmrn, encounters AS encounter, _id, 3 AS kind, i, orders.active.diets[i].name AS text, orders.active.diets[i].createdAt AS asked FROM (SELECT *, generate_subscripts(orders.active.diets, 1) AS i FROM patients)
  UNION ALL SELECT CPMRN AS cpmrn, encounters AS encounter, _id, 4 AS kind, i, orders.active.procedures[i].name AS text, orders.active.procedures[i].createdAt AS asked FROM (SELECT *, generate_subscripts(orders.active.procedures, 1) AS i FROM patients)
  UNION ALL SELECT CPMRN AS cpmrn, encounters AS encounter, _id, 5 AS kind, i, orders.active.bloods[i].title AS text, orders.active.bloods[i].createdAt AS asked FROM (SELECT *, generate_subscripts(orders.active.bloods, 1) AS i FROM patients)
  UNION ALL SELECT CPMRN AS cpmrn, encounters AS encounter, _id, 6 AS kind, i, orders.active.vents[i].name AS text, orders.active.vents[i].createdAt AS asked FROM (SELECT *, generate_subscripts(orders.active.vents, 1) AS i FROM patients)
  UNION ALL SELECT CPMRN AS cpmrn, encounters AS encounter, _id, 7 AS kind, i, orders.completed.medications[i].name AS text, orders.completed.medications[i].createdAt AS asked FROM (SELECT *, generate_subscripts(orders.completed.medications, 1) AS i FROM patients)
  UNION ALL SELECT CPMRN AS cpmrn, encounters AS encounter, _id, 8 AS kind, i, orders.completed.labs[i].investigation AS text, orders.completed.labs[i].createdAt AS asked FROM (SELECT *, generate_subscripts(orders.completed.labs, 1) AS i FROM patients)
  UNION ALL SELECT CPMRN AS cpmrn, encounters AS encounter, _id, 9 AS kind, i, orders.completed.diets[i].name AS text, orders.completed.diets[i].createdAt AS asked FROM (SELECT *, generate_subscripts(orders.completed.diets, 1) AS i FROM patients)
  UNION ALL SELECT CPMRN AS cpmrn, encounters AS encounter, _id, 10 AS kind, i, orders.completed.procedures[i].name AS text, orders.completed.procedures[i].createdAt AS asked FROM (SELECT *, generate_subscripts(orders.completed.procedures, 1) AS i FROM patients)
  UNION ALL SELECT CPMRN AS cpmrn, encounters AS encounter, _id, 11 AS kind, i, orders.completed.bloods[i].title AS text, orders.completed.bloods[i].createdAt AS asked FROM (SELECT *, generate_subscripts(orders.completed.bloods, 1) AS i FROM patients)
  UNION ALL SELECT CPMRN AS cpmrn, encounters AS encounter, _id, 12 AS kind, i, orders.completed.vents[i].name AS text, orders.completed.vents[i].createdAt AS asked FROM (SELECT *, generate_subscripts(orders.completed.vents, 1) AS i FROM patients)
),
matched AS (SELECT * FROM orders JOIN keywords ON contains(lower(text), lower(keyword)) WHERE asked IS NOT NULL),
rates AS (
  SELECT o.keyword, o._id, o.kind, o.i,
    avg(r.rr) FILTER (r.t < o.asked) AS rr_before, avg(r.rr) FILTER (r.t > o.asked) AS rr_after
  FROM matched o LEFT JOIN readings r ON r.cpmrn = o.cpmrn AND r.encounter = o.encounter
    AND r.t BETWEEN o.asked - INTERVAL 6 HOURS AND o.asked + INTERVAL 6 HOURS
  GROUP BY ALL
)
SELECT keyword, count(_id) AS orders, count(*) FILTER (rr_before IS NOT NULL AND rr_after IS NOT NULL) AS measured,
  avg(rr_before) FILTER (rr_after IS NOT NULL) AS rr_before, avg(rr_after) FILTER (rr_before IS NOT NULL) AS rr_after
FROM keywords LEFT JOIN rates USING (keyword) GROUP BY keyword
