WITH {{logged_answers}}
SELECT * EXCLUDE (ts, node, env, action) FROM answers
