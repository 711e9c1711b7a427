SELECT * FROM movements WHERE process_code ILIKE 'EM%'
