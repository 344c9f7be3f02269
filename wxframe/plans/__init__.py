"""Jobs that store tables, and the named queries over a folder of tables."""
