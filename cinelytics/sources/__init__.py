"""Typed readers and writers for the catalogue, genre tags, ratings and raw deliveries."""
