"""DataFrame operators of the import: parsing, extraction, grouping, ids and lookups."""
