WITH RECURSIVE above AS (
    SELECT id, parent_id AS ancestor_id FROM categories
    UNION
    SELECT above.id, c.parent_id FROM above JOIN categories c ON c.id = above.ancestor_id
),
cycle_members AS (SELECT id FROM above WHERE id = ancestor_id)
SELECT id AS category_id,
       if(parent_id = ancestor_id, 'dangling', 'below_dangling') AS problem,
       ancestor_id AS cause_id
FROM above JOIN categories USING (id)
WHERE ancestor_id NOT IN (SELECT id FROM categories)
UNION ALL
SELECT id, if(bool_or(id = ancestor_id), 'cycle', 'below_cycle'), min(ancestor_id)
FROM above
WHERE ancestor_id IN (SELECT id FROM cycle_members)
GROUP BY id
