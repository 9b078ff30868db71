WITH {{calls}},
applied AS (FROM accepted),
{{replay}}
FROM final_members
