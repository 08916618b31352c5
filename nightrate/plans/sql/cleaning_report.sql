SELECT
    count(*) AS n_raw,
    count(*) FILTER (verdict = 'unpriced') AS n_unpriced,
    count(*) FILTER (verdict = 'long_stay') AS n_long_stay_quote,
    count(*) FILTER (verdict = 'out_of_range') AS n_out_of_range,
    count(*) FILTER (verdict = 'kept') AS n_kept
FROM ${parsed_dump}
