"""Readers: landed tables, feed bodies, snapshot lines and files, upload notices."""
