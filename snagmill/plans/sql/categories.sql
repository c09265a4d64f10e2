-- The eight categories with their warehouse keys.
SELECT unnest(names) AS category, generate_subscripts(names, 1) AS category_key
FROM (SELECT ['Network', 'Infrastructure', 'Cleanliness', 'Canteen',
              'Electrical', 'Lab Equipment', 'Water', 'Other'] AS names)
