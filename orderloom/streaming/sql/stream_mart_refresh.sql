-- All but id, which is free.
SELECT * FROM {mart_build}
