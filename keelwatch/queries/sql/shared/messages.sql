SELECT *,
       row_number() OVER (PARTITION BY mailbox ORDER BY received_at DESC, message_id DESC) AS place,
       NOT is_read AND has_attachments AND contains(lower(subject), 'none') AS is_match
FROM (SELECT DISTINCT ON (mailbox, message_id) * FROM mail_messages)
