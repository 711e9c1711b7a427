-- uses: current_rows
SELECT process_code, transfer_reason,
       regexp_matches(coalesce(transfer_reason, ''), '[^\pZ\t-\r\x1c-\x1f\x85]') AS has_reason
FROM current_rows
