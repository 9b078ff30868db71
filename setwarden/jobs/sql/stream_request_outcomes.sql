-- The core of the `outcomes` table that the request stream keeps.
WITH {{requests}},
{{effects}}
SELECT seq, status, error_id, size_before, size_after FROM outcomes
