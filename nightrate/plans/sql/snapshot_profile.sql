SELECT
    feature AS column_name,
    place AS position,
    count(*) AS n_rows,
    count(*) - count(number) - count(text) AS n_missing,
    count(DISTINCT number) + count(DISTINCT text) AS n_distinct,
    min(number) AS min_value,
    median(number) AS median_value,
    max(number) AS max_value,
    CASE WHEN feature IN ('room_type', 'neighbourhood') THEN list_sort(list_distinct(list(text))) END
        AS categories
FROM ${listing_values}
GROUP BY feature, place
