"""End-to-end jobs over named input tables in a base folder."""
