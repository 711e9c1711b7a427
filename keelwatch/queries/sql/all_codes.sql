-- uses: current_pairs
SELECT process_code FROM current_pairs
