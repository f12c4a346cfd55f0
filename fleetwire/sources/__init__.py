"""Reading the standard tables, the message archive and the broker connector."""
