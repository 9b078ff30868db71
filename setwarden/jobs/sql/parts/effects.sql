applied AS (FROM accepted),
{{replay}},
{{sizes_around}}
