"""Named jobs that read a folder of tables and return a DataFrame."""
