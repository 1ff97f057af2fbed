"""DataFrame-to-DataFrame operators: versioning, cleansing, keys, merges and lookups."""
