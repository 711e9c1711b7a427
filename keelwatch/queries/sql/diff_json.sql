-- uses: change_documents
SELECT * EXCLUDE (is_current) FROM change_documents WHERE NOT is_current
