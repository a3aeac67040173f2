"""Sources: broker messages, change events and Avro files."""
