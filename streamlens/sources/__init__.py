"""Readers for topic dumps, Kafka topics, landing folders and growing log files."""
