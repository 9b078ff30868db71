-- `text` URL-decoded, null if malformed. Each character is decoded alone, so a broken one can
-- become U+FFFD.
CASE WHEN regexp_full_match(text, '(?s)([^%]|%[[:xdigit:]]{2})*') THEN coalesce(array_to_string([
    coalesce(try(url_decode(piece)), chr(65533))
    FOR piece IN regexp_extract_all(
        replace(text, '+', ' '),
        '(?is)[^%]+|%[cd].%[89ab].|%e.(?:%[89ab].){1,2}|%f[0-4](?:%[89ab].){1,3}|%..'
    )
], ''), '') END
