SELECT
    CASE WHEN grouping(l.room_type) = 1 THEN 'overall' ELSE 'room_type' END AS scope,
    coalesce(l.room_type, '') AS room_type,
    count(*) AS n_listings,
    quantile_cont(price_eur, 0.1) AS low_eur,
    quantile_cont(price_eur, 0.5) AS median_eur,
    quantile_cont(price_eur, 0.9) AS high_eur
FROM listings AS l
GROUP BY ROLLUP (l.room_type)
HAVING grouping(l.room_type) = 1 OR l.room_type IS NOT NULL
