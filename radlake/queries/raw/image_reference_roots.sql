WITH RECURSIVE links AS (
    SELECT sop_instance_uid AS child, as_text AS parent
    FROM instances JOIN firsts USING (payload_id)
    WHERE is_current AND path = '00081140/00081155' AND as_text IS NOT NULL
), chains AS (
    SELECT child AS origin, [child] AS visited, parent AS reached FROM links
    UNION ALL
    SELECT origin, visited || [child], parent
    FROM chains JOIN links ON child = reached
    WHERE NOT list_contains(visited, reached)
)
SELECT origin AS sop_instance_uid,
       CASE WHEN list_contains(visited, reached) THEN 'cycle'
            WHEN reached IN (SELECT sop_instance_uid FROM raw_instances) THEN 'rooted'
            ELSE 'dangling' END AS chain_status,
       if(list_contains(visited, reached), NULL, reached) AS root_uid,
       if(list_contains(visited, reached), NULL, len(visited))::INT AS hops
FROM chains
QUALIFY len(visited) = max(len(visited)) OVER (PARTITION BY origin)
