WITH cells AS (
    SELECT
        position,
        label,
        coalesce(number, fill_value, (text IS NOT DISTINCT FROM category)::DOUBLE) AS value,
        count(*) AS n,
        sum(price_eur) AS total
    FROM ${listing_values}
    JOIN ${holdout_split} USING (listing_id)
    JOIN ${design_columns} USING (feature)
    WHERE NOT is_test
    GROUP BY ALL
),
sides AS (
    SELECT
        position,
        label,
        (value + lead(value) OVER upto) / 2 AS threshold,
        (sum(n) OVER upto)::BIGINT AS n_left,
        (sum(n) OVER whole - sum(n) OVER upto)::BIGINT AS n_right,
        sum(total) OVER upto / n_left AS mean_left,
        (sum(total) OVER whole - sum(total) OVER upto) / n_right AS mean_right
    FROM cells
    WINDOW whole AS (PARTITION BY position), upto AS (PARTITION BY position ORDER BY value)
),
tied AS (
    SELECT *, n_left * n_right / (n_left + n_right) * pow(mean_left - mean_right, 2) AS gain
    FROM sides
    WHERE n_right > 0
    QUALIFY gain >= max(gain) OVER (PARTITION BY position) * (1 - 1e-9)
),
best AS (
    SELECT *, gain >= max(gain) OVER () * (1 - 1e-9) AS near_top
    FROM tied
    QUALIFY threshold = min(threshold) OVER (PARTITION BY position)
)
SELECT * EXCLUDE (position, near_top), position = min(position) FILTER (near_top) OVER () AS is_best
FROM best
