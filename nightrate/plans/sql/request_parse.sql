WITH typed AS (
    SELECT DISTINCT
        request_id,
        regexp_replace(
            coalesce(COLUMNS(['room_type', 'guests', 'bedrooms', 'beds', 'bathrooms']), ''),
            '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'
        ) AS '\0'
    FROM price_requests
),
numbers AS (
    SELECT
        *,
        TRY_CAST(regexp_extract(
            replace(COLUMNS(['guests', 'bedrooms', 'beds', 'bathrooms']), ',', '.'),
            '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$'
        ) AS DOUBLE) AS 'n_\0'
    FROM typed
),
sized AS (
    SELECT *, CASE WHEN guests = '' THEN 2 WHEN n_guests % 1 = 0 THEN n_guests END AS party
    FROM numbers
)
SELECT
    request_id,
    list_filter(
        ['Entire home/apt', 'Private room', 'Hotel room', 'Shared room'],
        lambda name, menu_no: starts_with(lower(name), lower(room_type))
            OR regexp_full_match(room_type, '0*' || menu_no)
    )[1] AS room_type,
    party AS guests,
    CASE
        WHEN bedrooms = '' AND party IS NOT NULL THEN greatest(1, floor(party / 2))
        WHEN n_bedrooms % 1 = 0 THEN n_bedrooms
    END AS bedrooms,
    CASE
        WHEN beds = '' AND party IS NOT NULL THEN greatest(1, floor((party + 1) / 2))
        WHEN n_beds % 1 = 0 THEN n_beds
    END AS beds,
    CASE WHEN bathrooms = '' THEN 1 WHEN isfinite(n_bathrooms) THEN n_bathrooms END AS bathrooms
FROM sized
