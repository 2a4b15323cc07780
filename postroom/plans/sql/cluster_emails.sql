SELECT * FROM $enrich_addresses
