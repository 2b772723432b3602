-- Each category's chain of ancestors, ending at a root, a dangling parent or a cycle.
WITH RECURSIVE walk(category_id, node_id, parent_id, depth, path, visited) AS (
  SELECT category_id, category_id, parent_category_id, 0, name, [category_id] FROM categories
  UNION ALL
  SELECT w.category_id, c.category_id, c.parent_category_id, w.depth + 1, c.name || ' > ' || w.path,
         list_append(w.visited, c.category_id)
  FROM walk w JOIN categories c ON w.parent_id = c.category_id
  WHERE NOT list_contains(w.visited, c.category_id)
), last AS (
  SELECT *, row_number() OVER (PARTITION BY category_id ORDER BY depth DESC) AS rn FROM walk
)
SELECT l.category_id, l.node_id AS root_id, CAST(l.depth AS INTEGER) AS depth, l.path,
       CASE WHEN l.parent_id IS NULL THEN 'root'
            WHEN list_contains(l.visited, l.parent_id) THEN 'cycle'
            WHEN l.parent_id NOT IN (SELECT category_id FROM categories) THEN 'dangling'
            ELSE 'cycle' END AS end_reason
FROM last l WHERE rn = 1
