-- Each listing's newest scrape; among ties a kept one, then the one with the greatest values.
SELECT * EXCLUDE (last_scraped, price, nights)
FROM ${parsed_dump}
QUALIFY row_number() OVER (
    PARTITION BY listing_id
    ORDER BY
        last_scraped DESC NULLS LAST,
        verdict = 'kept' DESC,
        accommodates DESC NULLS LAST,
        bedrooms DESC NULLS LAST,
        beds DESC NULLS LAST,
        bathrooms DESC NULLS LAST,
        bathroom_shared DESC NULLS LAST,
        amenities_count DESC NULLS LAST,
        minimum_nights DESC NULLS LAST,
        availability_365 DESC NULLS LAST,
        number_of_reviews DESC NULLS LAST,
        review_scores_rating DESC NULLS LAST,
        host_is_superhost DESC NULLS LAST,
        latitude DESC NULLS LAST,
        longitude DESC NULLS LAST,
        km_to_center DESC NULLS LAST,
        room_type DESC NULLS LAST,
        neighbourhood DESC NULLS LAST,
        price_eur DESC NULLS LAST
) = 1
