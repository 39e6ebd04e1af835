"""Schemas, readers and writers for message logs, message folders and stores."""
