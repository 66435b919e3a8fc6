-- reads: peak_capacity
SELECT c.station, p.plant_id, p.design_capacity, c.planning_capacity,
       CASE WHEN c.planning_capacity IS NOT NULL AND p.design_capacity IS NOT NULL
            THEN c.planning_capacity > p.design_capacity END AS exceeds
FROM peak_capacity c JOIN plants p ON p.station = c.station
