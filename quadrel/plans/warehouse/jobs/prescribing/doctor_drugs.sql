-- Each drug offered to each doctor, with the registered specialty, which unregistered doctors lack.
-- The offers are summed before the join, since one account may hold a large share of them.
WITH offered AS (
    SELECT doctor_id, drug_name, count(*) AS n_offers, count_if(prescribed = 'Yes') AS n_prescribed
    FROM {prescriptions}
    GROUP BY doctor_id, drug_name
)
SELECT doctor_id, drug_name, specialty, n_offers, n_prescribed
FROM offered LEFT JOIN {doctors} USING (doctor_id)
