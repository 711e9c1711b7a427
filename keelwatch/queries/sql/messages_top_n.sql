-- uses: messages
SELECT mailbox, message_id, place AS position, received_at, subject FROM messages WHERE place <= 100
