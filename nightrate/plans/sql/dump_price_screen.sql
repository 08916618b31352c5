SELECT listing_id, price, nights, verdict FROM ${parsed_dump}
