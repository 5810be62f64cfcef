"""DataFrame operators: parsers, aggregates, ordered scans, windows, CDC and hash sinks."""
