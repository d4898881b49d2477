"""Input readers, table storage and the shared staging directory."""
