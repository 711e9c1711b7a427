-- uses: messages
SELECT mailbox, message_id, position, received_at, file.name, file.content,
       octet_length(file.content) AS size, place, is_match
FROM (
    SELECT *, unnest(attachments) AS file, generate_subscripts(attachments, 1) AS position
    FROM messages
)
WHERE suffix(lower(file.name), '.pdf')
