"""Data sources and sinks: files, databases, Kafka topics and the table store."""
