-- Delivered lines with the states at both of their ends and the distance between them.
-- uses: delivered_lines, customer_profiles, zip_centroids
SELECT
    delivered_lines.*,
    coalesce(shop_state, 'N/A') AS seller_state,
    coalesce(home_state, 'N/A') AS customer_state,
    sin(radians(home.latitude - shop.latitude) / 2) ** 2
        + cos(radians(home.latitude)) * cos(radians(shop.latitude))
        * sin(radians(home.longitude - shop.longitude) / 2) ** 2 AS haversine,
    2 * 6371 * atan2(sqrt(haversine), sqrt(abs(1 - haversine))) AS distance_km
FROM delivered_lines
LEFT JOIN customer_profiles USING (customer_id)
LEFT JOIN (
    SELECT seller_id, min(seller_state) AS shop_state, min(seller_zip_code_prefix) AS shop_zip
    FROM sellers
    GROUP BY seller_id
) USING (seller_id)
LEFT JOIN zip_centroids AS shop ON shop.zip_code_prefix = shop_zip
LEFT JOIN zip_centroids AS home ON home.zip_code_prefix = home_zip
