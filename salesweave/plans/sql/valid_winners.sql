-- The rows that the default run curates, with all their columns.
SELECT * FROM ({{default_pairings}}) WHERE place = 1 AND rejection_reason IS NULL
