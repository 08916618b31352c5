WITH split AS (
    SELECT s.*, room_type FROM ${holdout_split} AS s JOIN listings USING (listing_id)
),
bands AS (
    SELECT room_type, quantile_cont(price_eur, [0.1, 0.5, 0.9]) AS own
    FROM split WHERE NOT is_test GROUP BY room_type
),
scored AS (
    SELECT
        *,
        coalesce(own, (SELECT quantile_cont(price_eur, [0.1, 0.5, 0.9]) FROM split WHERE NOT is_test))
            AS band
    FROM split LEFT JOIN bands USING (room_type)
)
SELECT
    CASE WHEN is_test THEN 'test' ELSE 'train' END AS side,
    count(*) AS n_listings,
    count(*) - count(own) AS n_fallback,
    avg(abs(price_eur - band[2])) AS mae,
    1 - avg(pow(price_eur - band[2], 2)) / nullif(var_pop(price_eur), 0) AS r2,
    avg((price_eur BETWEEN band[1] - 1e-6 AND band[3] + 1e-6)::INTEGER) AS coverage,
    median(band[3] - band[1]) AS median_width
FROM scored
GROUP BY is_test
