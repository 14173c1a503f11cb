"""Reports over clean tables and the event fact; each returns a DataFrame."""
