-- uses: poll_pairs
WITH RECURSIVE links AS (
    SELECT DISTINCT {'vessel': a.vessel, 'voyage': a.voyage, 'etd_date': a.etd::DATE} AS earlier,
           {'vessel': b.vessel, 'voyage': b.voyage, 'etd_date': b.etd::DATE} AS later
    FROM poll_pairs
    WHERE a.vessel || a.voyage || b.vessel || b.voyage IS NOT NULL
      AND (a.vessel <> b.vessel OR a.voyage <> b.voyage) AND b.etd::DATE > a.etd::DATE
), chains (departure, steps, start) AS (
    SELECT earlier, 0::BIGINT, earlier.etd_date FROM links
    UNION
    SELECT later, steps + 1, start FROM chains JOIN links ON earlier = departure
)
SELECT departure.vessel, departure.voyage, departure.etd_date, max(steps) AS depth,
       min(start) AS first_date
FROM chains GROUP BY ALL
