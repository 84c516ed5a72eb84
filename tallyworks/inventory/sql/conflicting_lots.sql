-- The raw rows of the lots that contradict each other.
-- uses: lot_dimension
SELECT * FROM lotes WHERE lote_id IS NOT NULL AND lote_id NOT IN (SELECT lote_id FROM lot_dimension)
