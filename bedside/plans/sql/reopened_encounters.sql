-- Encounters mixing discharged and open rows.
SELECT cpmrn, encounter,
       count(*) FILTER (WHERE isDischarged) AS discharged_rows,
       count(*) FILTER (WHERE NOT isDischarged) AS open_rows,
       max(vitalTimestamp) FILTER (WHERE isDischarged) AS last_discharged_at
FROM vitals_history
WHERE cpmrn IS NOT NULL AND encounter IS NOT NULL
GROUP BY cpmrn, encounter
HAVING count(*) FILTER (WHERE isDischarged) > 0 AND count(*) FILTER (WHERE NOT isDischarged) > 0
