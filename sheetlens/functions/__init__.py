"""Column expressions shared by every job (text, parsing, display formats)."""
