SELECT DISTINCT mailbox, message_id,
       unnest(regexp_extract_all(subject, '[A-Za-z0-9-]+')) AS process_code, received_at
FROM mail_messages
