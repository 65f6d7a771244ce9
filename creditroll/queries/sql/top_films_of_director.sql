SELECT * EXCLUDE (field, term)
FROM term_hits
WHERE field = 'director' AND term = 'orvel tandrisk'
