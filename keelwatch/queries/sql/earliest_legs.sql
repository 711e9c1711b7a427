SELECT movement_id, min(etd) AS transship_etd FROM movement_legs GROUP BY ALL
