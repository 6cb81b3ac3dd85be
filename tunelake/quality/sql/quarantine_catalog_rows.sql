-- Catalogue rows that break a raw rule, with the offending columns.
SELECT id, name, danceability, energy, tempo, loudness,
       concat_ws(',', if(id IS NULL, 'id', NULL), if(name IS NULL, 'name', NULL),
                 if(danceability NOT BETWEEN 0 AND 1, 'danceability', NULL),
                 if(energy NOT BETWEEN 0 AND 1, 'energy', NULL), if(tempo NOT BETWEEN 40 AND 250, 'tempo', NULL),
                 if(loudness NOT BETWEEN -60 AND 5, 'loudness', NULL)) AS broken_columns
FROM catalog_tracks
WHERE broken_columns <> ''
