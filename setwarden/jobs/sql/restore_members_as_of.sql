WITH {{requests}},
applied AS (FROM accepted WHERE ts <= TIMESTAMPTZ '2025-03-06 12:00:00+00'),
{{replay}}
FROM final_members
