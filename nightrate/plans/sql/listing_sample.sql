SELECT
    listing_id,
    (row_number() OVER (ORDER BY listing_id))::INTEGER AS dot_no,
    printf('%.5f', latitude)::DOUBLE AS latitude,
    printf('%.5f', longitude)::DOUBLE AS longitude,
    round_even(price_eur, 0)::INTEGER AS price,
    list_position(['Entire home/apt', 'Private room', 'Hotel room', 'Shared room'], room_type) - 1
        AS type_no
FROM (SELECT * FROM listings ORDER BY md5(listing_id || ':map:20260907'), listing_id LIMIT 2000)
