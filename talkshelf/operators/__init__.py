"""Generic DataFrame operators used by the catalogue's jobs."""
