SELECT msg_id, to_host FROM $enrich_addresses
