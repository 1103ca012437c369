SELECT * FROM valid WHERE day IS NOT NULL
