-- uses: subject_words
SELECT mailbox, message_id, word AS process_code, received_at, cycle_id, vessel, voyage, etd
FROM (
    SELECT DISTINCT ON (mailbox, message_id, word)
           mailbox, message_id, w.process_code AS word, received_at, s.*
    FROM subject_words w
    LEFT JOIN shipment_snapshots s ON s.process_code = w.process_code AND polled_at <= received_at
    WHERE w.process_code IN (SELECT process_code FROM shipment_snapshots)
    ORDER BY ALL DESC NULLS LAST
)
