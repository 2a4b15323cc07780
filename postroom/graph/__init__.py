"""Graph analytics on the sender-recipient graph and the message reply graph."""
