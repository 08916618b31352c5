SELECT
    listing_id,
    is_test,
    coalesce(accommodates, fill['accommodates']) AS accommodates,
    coalesce(bedrooms, fill['bedrooms']) AS bedrooms,
    coalesce(beds, fill['beds']) AS beds,
    coalesce(bathrooms, fill['bathrooms']) AS bathrooms,
    coalesce(bathroom_shared, fill['bathroom_shared']) AS bathroom_shared,
    coalesce(amenities_count, fill['amenities_count']) AS amenities_count,
    coalesce(minimum_nights, fill['minimum_nights']) AS minimum_nights,
    coalesce(availability_365, fill['availability_365']) AS availability_365,
    coalesce(number_of_reviews, fill['number_of_reviews']) AS number_of_reviews,
    coalesce(review_scores_rating, fill['review_scores_rating']) AS review_scores_rating,
    coalesce(host_is_superhost, fill['host_is_superhost']) AS host_is_superhost,
    coalesce(latitude, fill['latitude']) AS latitude,
    coalesce(longitude, fill['longitude']) AS longitude,
    coalesce(km_to_center, fill['km_to_center']) AS km_to_center,
    (14 - list_count([
        accommodates, bedrooms, beds, bathrooms, bathroom_shared, amenities_count, minimum_nights,
        availability_365, number_of_reviews, review_scores_rating, host_is_superhost, latitude,
        longitude, km_to_center
    ]))::INTEGER AS n_imputed
FROM (
    SELECT *, (SELECT map(list(label), list(fill_value)) FROM ${design_columns}) AS fill
    FROM listings JOIN ${holdout_split} USING (listing_id)
)
