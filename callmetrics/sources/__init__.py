"""Input schemas and readers, and table writers."""
