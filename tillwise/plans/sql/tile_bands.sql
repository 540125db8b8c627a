-- The total scores that each segment takes under the tile rule.
SELECT *
FROM (VALUES ('Champion', 13, 15), ('Loyal', 10, 12), ('Potential', 7, 9),
             ('At Risk', 5, 6), ('Lost', 3, 4)) AS bands (band, lowest, highest)
