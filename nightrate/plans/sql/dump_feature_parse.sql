SELECT
    listing_id, bedrooms, beds, review_scores_rating, bathrooms, bathroom_shared, amenities_count,
    host_is_superhost, km_to_center
FROM ${parsed_dump}
