SELECT msg_id, to_2ld FROM $enrich_addresses
