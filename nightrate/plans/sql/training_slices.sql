SELECT
    listing_id,
    row_number() OVER shuffled AS position,
    (ntile(5) OVER shuffled)::INTEGER AS fold,
    row_number() OVER shuffled <= (count(*) OVER () + 3) // 4 AS is_tuning,
    row_number() OVER shuffled <= (count(*) OVER () + 9) // 10 AS is_stopping
FROM ${holdout_split}
WHERE NOT is_test
WINDOW shuffled AS (ORDER BY md5(listing_id || ':20260907'), listing_id)
