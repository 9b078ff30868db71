WITH {{requests}}
SELECT seq, raw_action, action, action IS NOT NULL AS known FROM checked
