SELECT * FROM movements WHERE etd IS NOT NULL AND coalesce(confirmed_at, closed_at) IS NULL
