-- uses: incident_impacts
SELECT application_id, count(*) AS incidents, count(hours) AS resolved, avg(hours) AS avg_hours,
    max(hours) AS max_hours
FROM incident_impacts
GROUP BY application_id
