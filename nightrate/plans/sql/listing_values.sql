-- One row per listing and model column.
SELECT listing_id, unnest([
    {'place': 1, 'feature': 'accommodates', 'number': accommodates, 'text': NULL},
    {'place': 2, 'feature': 'bedrooms', 'number': bedrooms, 'text': NULL},
    {'place': 3, 'feature': 'beds', 'number': beds, 'text': NULL},
    {'place': 4, 'feature': 'bathrooms', 'number': bathrooms, 'text': NULL},
    {'place': 5, 'feature': 'bathroom_shared', 'number': bathroom_shared, 'text': NULL},
    {'place': 6, 'feature': 'amenities_count', 'number': amenities_count, 'text': NULL},
    {'place': 7, 'feature': 'minimum_nights', 'number': minimum_nights, 'text': NULL},
    {'place': 8, 'feature': 'availability_365', 'number': availability_365, 'text': NULL},
    {'place': 9, 'feature': 'number_of_reviews', 'number': number_of_reviews, 'text': NULL},
    {'place': 10, 'feature': 'review_scores_rating', 'number': review_scores_rating, 'text': NULL},
    {'place': 11, 'feature': 'host_is_superhost', 'number': host_is_superhost, 'text': NULL},
    {'place': 12, 'feature': 'latitude', 'number': latitude, 'text': NULL},
    {'place': 13, 'feature': 'longitude', 'number': longitude, 'text': NULL},
    {'place': 14, 'feature': 'km_to_center', 'number': km_to_center, 'text': NULL},
    {'place': 15, 'feature': 'room_type', 'number': NULL, 'text': room_type},
    {'place': 16, 'feature': 'neighbourhood', 'number': NULL, 'text': neighbourhood},
    {'place': 17, 'feature': 'price_eur', 'number': price_eur, 'text': NULL}
], recursive := true)
FROM listings
