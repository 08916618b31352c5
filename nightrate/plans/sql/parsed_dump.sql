-- Every dump row with its numbers read and its cleaning verdict.
WITH read AS (
    SELECT
        *,
        '^[\s\p{Z}]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[\s\p{Z}]*$'
            AS number_pattern,
        TRY_CAST(regexp_extract(translate(price, '$,', ''), number_pattern, 1) AS DOUBLE) AS amount,
        TRY_CAST(regexp_extract(bedrooms, number_pattern, 1) AS DOUBLE) AS n_bedrooms,
        TRY_CAST(regexp_extract(beds, number_pattern, 1) AS DOUBLE) AS n_beds,
        TRY_CAST(regexp_extract(bathrooms, number_pattern, 1) AS DOUBLE) AS n_bathrooms,
        TRY_CAST(regexp_extract(review_scores_rating, number_pattern, 1) AS DOUBLE) AS rating,
        '^[0-9]{4}-[0-9]{2}-[0-9]{2}$' AS date_pattern,
        TRY_CAST(regexp_extract(price_quote_checkin_date, date_pattern) AS DATE) AS checkin,
        TRY_CAST(regexp_extract(price_quote_checkout_date, date_pattern) AS DATE) AS checkout,
        pow(sin(radians(latitude - 41.8962) / 2), 2)
            + cos(radians(latitude)) * cos(radians(41.8962))
            * pow(sin(radians(longitude - 12.4823) / 2), 2) AS haversine
    FROM raw_listings
)
SELECT
    id AS listing_id,
    accommodates::DOUBLE AS accommodates,
    CASE WHEN isfinite(n_bedrooms) THEN n_bedrooms END AS bedrooms,
    CASE WHEN isfinite(n_beds) THEN n_beds END AS beds,
    coalesce(
        CASE WHEN isfinite(n_bathrooms) THEN n_bathrooms END,
        TRY_CAST(regexp_extract(bathrooms_text, '[0-9]+(\.[0-9]+)?') AS DOUBLE),
        CASE WHEN bathrooms_text ILIKE '%half%' THEN 0.5 END
    ) AS bathrooms,
    coalesce(bathrooms_text ILIKE '%shared%', false)::DOUBLE AS bathroom_shared,
    (CASE WHEN json_valid(amenities) THEN json_array_length(amenities) ELSE 0 END)::DOUBLE
        AS amenities_count,
    minimum_nights::DOUBLE AS minimum_nights,
    availability_365::DOUBLE AS availability_365,
    number_of_reviews::DOUBLE AS number_of_reviews,
    CASE WHEN isfinite(rating) THEN rating END AS review_scores_rating,
    (CASE host_is_superhost WHEN 't' THEN 1 WHEN 'f' THEN 0 END)::DOUBLE AS host_is_superhost,
    latitude,
    longitude,
    round_even(2 * 6371.0088 * asin(sqrt(haversine)) * 1000, 0) / 1000 AS km_to_center,
    room_type,
    neighbourhood_cleansed AS neighbourhood,
    round_even(amount * 100, 0) / 100 AS price_eur,
    last_scraped,
    CASE WHEN isfinite(amount) THEN amount END AS price,
    (checkout - checkin)::INTEGER AS nights,
    CASE
        WHEN amount IS NULL OR NOT isfinite(amount) THEN 'unpriced'
        WHEN nights IS NULL OR nights > 7 THEN 'long_stay'
        WHEN amount NOT BETWEEN 20 AND 1000 THEN 'out_of_range'
        ELSE 'kept'
    END AS verdict
FROM read
