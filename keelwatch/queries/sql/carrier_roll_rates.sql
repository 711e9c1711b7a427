-- uses: poll_pairs
SELECT a.carrier, count(DISTINCT process_code) AS shipments,
       count(DISTINCT process_code) FILTER (rolled) AS rolled_shipments,
       count(*) FILTER (rolled) AS rolls, rolled_shipments / shipments AS roll_rate
FROM (
    SELECT *,
           ((a.vessel, a.voyage) IS DISTINCT FROM (b.vessel, b.voyage)) AND b.etd > a.etd AS rolled
    FROM poll_pairs WHERE membership = 'common'
)
GROUP BY a.carrier
