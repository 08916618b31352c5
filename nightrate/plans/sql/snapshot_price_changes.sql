WITH moves AS (
    SELECT
        CASE WHEN fresh.listing_id IS NULL THEN known.neighbourhood ELSE fresh.neighbourhood END
            AS neighbourhood,
        round_even(known.price_eur * 100, 0) AS old_cents,
        round_even(fresh.price_eur * 100, 0) AS new_cents,
        fresh.price_eur / known.price_eur AS ratio
    FROM listings AS known
    FULL JOIN (SELECT * FROM ${current_scrapes} WHERE verdict = 'kept') AS fresh
        ON fresh.listing_id = known.listing_id
)
SELECT
    neighbourhood,
    count(*) FILTER (old_cents IS NULL) AS n_added,
    count(*) FILTER (new_cents IS NULL) AS n_removed,
    count(*) FILTER (new_cents > old_cents) AS n_raised,
    count(*) FILTER (new_cents < old_cents) AS n_lowered,
    count(*) FILTER (new_cents = old_cents) AS n_same,
    median(ratio) AS median_ratio
FROM moves
WHERE neighbourhood IS NOT NULL
GROUP BY neighbourhood
