"""Column expressions: payloads, topic filters, geometry."""
