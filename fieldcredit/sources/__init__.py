"""Readers and writers: lake layers, landed files, climate payloads, warehouse and logs."""
