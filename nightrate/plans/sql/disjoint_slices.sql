WITH copies AS (
    SELECT unnest([1, 2, 3, 4]) AS slicing, listing_id FROM ${holdout_split} WHERE NOT is_test
),
sliced AS (
    SELECT *, (ntile(5) OVER shuffled)::INTEGER AS slice_no
    FROM copies
    WINDOW shuffled AS (
        PARTITION BY slicing ORDER BY md5(listing_id || ':' || (20260906 + slicing)), listing_id
    )
)
SELECT *, count(*) OVER (PARTITION BY slicing, slice_no) AS slice_rows FROM sliced
