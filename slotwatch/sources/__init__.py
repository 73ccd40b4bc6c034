"""Input tables: declared schemas, batch readers and the database reader."""
