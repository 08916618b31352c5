SELECT
    neighbourhood,
    count(*) AS n_listings,
    median(price_eur) AS median_eur,
    (row_number() OVER (ORDER BY round(median(price_eur), 6) DESC, neighbourhood))::INTEGER
        AS price_rank
FROM ${snapshot_build}
WHERE neighbourhood IS NOT NULL
GROUP BY neighbourhood
