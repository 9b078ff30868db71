WITH {{uploads}}
FROM members UNION FROM adds
