"""Readers and writers: landed tables, history export, feed payloads, CSV,
JDBC and the layered table store."""
