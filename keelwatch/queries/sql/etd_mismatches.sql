-- uses: watched
WITH dated AS (
    SELECT *, etd::DATE AS day,
           count(*) OVER (PARTITION BY vessel_id, voyage_id, origin_id) AS call_movements
    FROM watched
), usual AS (
    SELECT vessel_id, voyage_id, origin_id, day AS usual_date, count(*) AS agreeing
    FROM dated GROUP BY ALL HAVING 2 * count(*) > max(call_movements)
)
SELECT movement_id, process_code, vessel_id, voyage_id, origin_id, etd, usual_date,
       day - usual_date AS days_off, call_movements, agreeing
FROM dated JOIN usual USING (vessel_id, voyage_id, origin_id) WHERE day <> usual_date
