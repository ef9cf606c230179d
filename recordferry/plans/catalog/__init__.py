"""Jobs that describe and validate relational column catalogs."""
