-- uses: pdfs
SELECT mailbox, message_id, received_at, subject,
       is_read OR EXISTS (FROM pdfs p WHERE p.mailbox = m.mailbox AND p.message_id = m.message_id)
           AS is_read,
       has_attachments
FROM mail_messages m
