-- Compares the result of all accepted requests with that of the requests in `intended`.
actual AS (
    WITH applied AS (FROM accepted),
    {{replay}}
    FROM final_members
),
meant AS (
    WITH applied AS (FROM intended),
    {{replay}}
    FROM final_members
),
repairs AS (
    SELECT *, 'add' AS repair FROM (FROM meant EXCEPT FROM actual)
    UNION ALL
    SELECT *, 'delete' FROM (FROM actual EXCEPT FROM meant)
)
