-- uses: pdfs, subject_words
WITH named AS (
    SELECT mailbox, message_id, process_code FROM subject_words
    WHERE process_code IN (SELECT process_code FROM movements)
), filed AS (
    SELECT process_code, sha256(content) AS document_id, min(name) AS name, min(size) AS size,
           count(DISTINCT (mailbox, message_id)) AS message_count,
           min(received_at) AS first_received_at
    FROM pdfs LEFT JOIN named USING (mailbox, message_id) WHERE content IS NOT NULL GROUP BY ALL
)
SELECT *, count(process_code) OVER (PARTITION BY document_id) AS shipments FROM filed
