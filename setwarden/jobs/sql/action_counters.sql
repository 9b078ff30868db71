WITH {{requests}},
totals AS (SELECT {{eight_counts}} FROM checked)
UNPIVOT totals ON COLUMNS(*) INTO NAME counter VALUE n
