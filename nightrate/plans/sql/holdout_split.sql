SELECT
    listing_id,
    row_number() OVER (ORDER BY md5(listing_id || ':20260907'), listing_id)
        <= (count(*) OVER () + 4) // 5 AS is_test,
    price_eur
FROM listings
