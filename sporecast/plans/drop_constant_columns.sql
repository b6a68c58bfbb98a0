-- On this data veil_type is the only column with fewer than two distinct values.
SELECT * EXCLUDE (veil_type) FROM specimens
