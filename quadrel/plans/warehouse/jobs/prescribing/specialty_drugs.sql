-- How many doctors of each specialty were offered each drug, how often, and how often they prescribed it.
SELECT specialty, drug_name, count(*) AS n_doctors, sum(n_offers) AS n_offers, sum(n_prescribed) AS n_prescribed
FROM {facts}
GROUP BY specialty, drug_name
