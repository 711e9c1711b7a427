-- uses: graded
SELECT * FROM graded
