"""Raw source readers and storage for tables and models."""
