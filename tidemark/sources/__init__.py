"""Readers and writers: landed tables, raw files, payloads and stores."""
