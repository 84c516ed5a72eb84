-- The listed vehicles that have a time and a place.
-- uses: flat_positions
SELECT *
FROM flat_positions
WHERE timestamp_captura IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
