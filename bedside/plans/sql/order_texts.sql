-- Order names, investigations and titles by state, kind and position.
WITH order_rows AS (
    SELECT _id, 0 AS s, 0 AS k, j, orders.active.medications[j].name AS t
    FROM (SELECT _id, orders, generate_subscripts(orders.active.medications, 1) AS j FROM patients)
    UNION ALL
    SELECT _id, 0 AS s, 1 AS k, j, orders.active.labs[j].investigation AS t
    FROM (SELECT _id, orders, generate_subscripts(orders.active.labs, 1) AS j FROM patients)
    UNION ALL
    SELECT _id, 0 AS s, 2 AS k, j, orders.active.diets[j].name AS t
    FROM (SELECT _id, orders, generate_subscripts(orders.active.diets, 1) AS j FROM patients)
    UNION ALL
    SELECT _id, 0 AS s, 3 AS k, j, orders.active.procedures[j].name AS t
    FROM (SELECT _id, orders, generate_subscripts(orders.active.procedures, 1) AS j FROM patients)
    UNION ALL
    SELECT _id, 0 AS s, 4 AS k, j, orders.active.bloods[j].title AS t
    FROM (SELECT _id, orders, generate_subscripts(orders.active.bloods, 1) AS j FROM patients)
    UNION ALL
    SELECT _id, 0 AS s, 5 AS k, j, orders.active.vents[j].name AS t
    FROM (SELECT _id, orders, generate_subscripts(orders.active.vents, 1) AS j FROM patients)
    UNION ALL
    SELECT _id, 1 AS s, 0 AS k, j, orders.pending.medications[j].name AS t
    FROM (SELECT _id, orders, generate_subscripts(orders.pending.medications, 1) AS j FROM patients)
    UNION ALL
    SELECT _id, 1 AS s, 1 AS k, j, orders.pending.labs[j].investigation AS t
    FROM (SELECT _id, orders, generate_subscripts(orders.pending.labs, 1) AS j FROM patients)
    UNION ALL
    SELECT _id, 1 AS s, 2 AS k, j, orders.pending.diets[j].name AS t
    FROM (SELECT _id, orders, generate_subscripts(orders.pending.diets, 1) AS j FROM patients)
    UNION ALL
    SELECT _id, 1 AS s, 3 AS k, j, orders.pending.procedures[j].name AS t
    FROM (SELECT _id, orders, generate_subscripts(orders.pending.procedures, 1) AS j FROM patients)
    UNION ALL
    SELECT _id, 1 AS s, 4 AS k, j, orders.pending.bloods[j].title AS t
    FROM (SELECT _id, orders, generate_subscripts(orders.pending.bloods, 1) AS j FROM patients)
    UNION ALL
    SELECT _id, 1 AS s, 5 AS k, j, orders.pending.vents[j].name AS t
    FROM (SELECT _id, orders, generate_subscripts(orders.pending.vents, 1) AS j FROM patients)
    UNION ALL
    SELECT _id, 2 AS s, 0 AS k, j, orders.completed.medications[j].name AS t
    FROM (SELECT _id, orders, generate_subscripts(orders.completed.medications, 1) AS j FROM patients)
    UNION ALL
    SELECT _id, 2 AS s, 1 AS k, j, orders.completed.labs[j].investigation AS t
    FROM (SELECT _id, orders, generate_subscripts(orders.completed.labs, 1) AS j FROM patients)
    UNION ALL
    SELECT _id, 2 AS s, 2 AS k, j, orders.completed.diets[j].name AS t
    FROM (SELECT _id, orders, generate_subscripts(orders.completed.diets, 1) AS j FROM patients)
    UNION ALL
    SELECT _id, 2 AS s, 3 AS k, j, orders.completed.procedures[j].name AS t
    FROM (SELECT _id, orders, generate_subscripts(orders.completed.procedures, 1) AS j FROM patients)
    UNION ALL
    SELECT _id, 2 AS s, 4 AS k, j, orders.completed.bloods[j].title AS t
    FROM (SELECT _id, orders, generate_subscripts(orders.completed.bloods, 1) AS j FROM patients)
    UNION ALL
    SELECT _id, 2 AS s, 5 AS k, j, orders.completed.vents[j].name AS t
    FROM (SELECT _id, orders, generate_subscripts(orders.completed.vents, 1) AS j FROM patients)
),
order_texts AS (SELECT _id, s, k, j, t FROM order_rows WHERE t IS NOT NULL)
SELECT p._id, coalesce((SELECT list(t ORDER BY s, k, j) FROM order_texts o WHERE o._id = p._id), []) AS order_texts
FROM patients p
