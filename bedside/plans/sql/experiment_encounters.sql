-- Encounters whose latest reading is chosen for the experiment.
WITH latest AS (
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
stats AS (
    SELECT cpmrn, encounter, count(*) AS readings,
           count(*) FILTER (WHERE isChosenForExperiment) AS chosen_readings,
           min(vitalTimestamp) FILTER (WHERE isChosenForExperiment) AS first_chosen_at
    FROM vitals_history
    WHERE cpmrn IS NOT NULL AND encounter IS NOT NULL
    GROUP BY cpmrn, encounter
)
SELECT s.* FROM stats s JOIN latest l USING (cpmrn, encounter) WHERE l.isChosenForExperiment
