"""Readers and parsers that turn raw feed payloads and append-only tables into structured rows."""
