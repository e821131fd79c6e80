"""Readers and writers for provider payloads, text batches, CSV backups and updatable tables."""
