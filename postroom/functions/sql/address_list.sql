SELECT msg_id, to_addr FROM $enrich_addresses
