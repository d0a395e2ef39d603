-- The least English category name of each product that has one.
SELECT product_id, min(product_category_name_english) AS category
FROM products
JOIN category_names USING (product_category_name)
GROUP BY product_id
HAVING category IS NOT NULL
