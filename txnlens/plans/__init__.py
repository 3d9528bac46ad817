"""Jobs that compose operators over a folder of tables."""
