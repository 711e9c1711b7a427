-- uses: messages
SELECT mailbox, message_id, received_at, subject FROM messages WHERE is_match
