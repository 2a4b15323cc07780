"""Reports over the message table and over fetched messages."""
