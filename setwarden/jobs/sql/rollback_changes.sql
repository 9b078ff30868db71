WITH {{requests}},
intended AS (FROM accepted WHERE ts <= TIMESTAMPTZ '2025-03-06 12:00:00+00'),
{{repairs}}
FROM repairs
