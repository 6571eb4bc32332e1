"""Runnable jobs over a folder of tables, and the end-to-end study."""
