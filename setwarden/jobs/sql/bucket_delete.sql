WITH {{uploads}}
FROM members EXCEPT FROM deletes
