"""Sources and sinks: explicit schemas, file formats, persisted tables and the outbox."""
