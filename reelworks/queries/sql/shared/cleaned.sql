-- The usable films with their gaps filled.
SELECT * EXCLUDE (src_order) FROM filled WHERE src_order IN (SELECT src_order FROM usable)
