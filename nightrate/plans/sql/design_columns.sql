SELECT
    (row_number() OVER (ORDER BY place, text) - 1)::INTEGER AS position,
    concat_ws('=', feature, text) AS label,
    feature,
    text AS category,
    CASE WHEN place <= 14 THEN coalesce(median(number), 0) END AS fill_value,
    count(number) + count(text) AS n_train
FROM ${listing_values} JOIN ${holdout_split} USING (listing_id)
WHERE NOT is_test AND (place <= 14 OR text IS NOT NULL)
GROUP BY place, feature, text
