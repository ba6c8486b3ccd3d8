WITH deleted AS (SELECT id FROM categories EXCEPT SELECT category_id FROM products)
SELECT c.id, name, if(d.id IS NULL, parent_id, NULL) AS parent_id, d.id IS NOT NULL AS became_root
FROM categories c LEFT JOIN deleted d ON d.id = c.parent_id
WHERE c.id NOT IN (FROM deleted)
