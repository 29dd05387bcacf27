"""Named queries and end-to-end jobs over one folder of input tables."""
