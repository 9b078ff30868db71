WITH {{requests}},
{{minute_counters}}
FROM minute_counters
