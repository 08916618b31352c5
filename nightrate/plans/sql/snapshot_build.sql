SELECT * EXCLUDE (last_scraped, price, nights, verdict)
FROM ${parsed_dump}
WHERE verdict = 'kept'
