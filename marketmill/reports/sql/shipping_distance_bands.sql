WITH places AS (
    SELECT geolocation_zip_code_prefix AS zip, radians(geolocation_lat) AS lat, radians(geolocation_lng) AS lng
    FROM geolocation_first_per_zip
    WHERE geolocation_lat BETWEEN -90 AND 90 AND geolocation_lng BETWEEN -180 AND 180
), directions AS (
    SELECT zip, [cos(lat) * cos(lng), cos(lat) * sin(lng), sin(lat)] AS unit FROM places
), shipments AS (
    SELECT *, list_distance(origin.unit, target.unit) AS chord, 2 * 6371 * asin(if(chord > 2, 1, chord / 2)) AS km
    FROM gld_fact_orders
    LEFT JOIN (SELECT seller_id, min(seller_zip) FROM brz_sellers GROUP BY 1) s (seller_key, zip) USING (seller_key)
    LEFT JOIN (SELECT customer_id, min(customer_zip) FROM brz_customers GROUP BY 1) c (customer_key, zip)
        USING (customer_key)
    LEFT JOIN directions origin ON origin.zip = s.zip
    LEFT JOIN directions target ON target.zip = c.zip
)
SELECT
    (floor(km / 250) * 250)::INTEGER AS band_start_km,
    count(*) AS items,
    avg(km) AS avg_distance_km,
    avg(freight_value) AS avg_freight,
    avg(delivery_days) AS avg_delivery_days,
    avg(review_score) AS avg_review_score
FROM shipments
GROUP BY 1
