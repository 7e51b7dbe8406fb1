-- Every distinct observation row once.
SELECT DISTINCT * FROM observations
