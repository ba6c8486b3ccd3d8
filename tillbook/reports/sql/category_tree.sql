WITH RECURSIVE reached AS (
    SELECT id, [name] AS names FROM categories WHERE parent_id IS NULL
    UNION ALL
    SELECT child.id, list_append(reached.names, child.name)
    FROM reached JOIN categories child ON child.parent_id = reached.id
)
SELECT id, name, parent_id, len(names)::INTEGER AS level, array_to_string(names, ' > ') AS path
FROM reached JOIN categories USING (id)
ORDER BY path, id
