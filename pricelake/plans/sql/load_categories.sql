-- Categories that accepted observations name and the catalogue lacks. An observation with a subcategory names
-- its category as a root and the subcategory as that root's child; without a category the subcategory is a
-- root; without a subcategory it names neither. A root is matched by name among roots, a child by name under
-- its root.
WITH {validated_feed},
pairs AS (
  SELECT DISTINCT coalesce(category, subcategory) AS root, CASE WHEN category IS NOT NULL THEN subcategory END AS child
  FROM accepted WHERE subcategory IS NOT NULL
),
roots AS (SELECT name, min(category_id) AS id FROM categories WHERE parent_category_id IS NULL GROUP BY name)
SELECT DISTINCT root AS name, CAST(NULL AS VARCHAR) AS parent_name FROM pairs
WHERE root NOT IN (SELECT name FROM roots)
UNION ALL
SELECT DISTINCT p.child AS name, p.root AS parent_name FROM pairs p LEFT JOIN roots r ON r.name = p.root
WHERE p.child IS NOT NULL
  AND (r.id IS NULL OR NOT EXISTS (
    SELECT 1 FROM categories c WHERE c.name = p.child AND c.parent_category_id = r.id))
