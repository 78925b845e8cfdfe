"""Data I/O: schema definitions, file formats, scratch storage and persisted tables."""
