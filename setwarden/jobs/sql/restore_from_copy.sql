WITH {{usable_copy}}
SELECT DISTINCT * FROM usable_copy
