-- How often each registered specialty takes up offers of each type of drug.
-- The offers are summed per doctor before the join, since one account may hold a large share of them.
WITH per_doctor AS (
    SELECT doctor_id, drug_type, count(*) AS n_offers, count_if(prescribed = 'Yes') AS n_prescribed
    FROM {offers}
    GROUP BY doctor_id, drug_type
)
SELECT specialty, drug_type, count(*) AS n_doctors, sum(n_offers) AS n_offers, sum(n_prescribed) AS n_prescribed
FROM per_doctor JOIN {doctors} USING (doctor_id)
GROUP BY specialty, drug_type
