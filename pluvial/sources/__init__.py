"""Sources: declared-schema table readers, payload decoding and fetching."""
