"""End-to-end jobs over a folder of tables, plus session and scratch helpers."""
