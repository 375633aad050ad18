"""Explicit schemas, file and Kafka readers, and the versioned table store for job output."""
