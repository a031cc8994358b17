"""Jobs: each reads stored tables or log folders and returns a DataFrame."""
