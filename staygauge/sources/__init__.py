"""I/O for tables, listing export files, JSON documents and the shared working directory."""
