"""Jobs, catalog and serving, and queries over a folder of tables."""
