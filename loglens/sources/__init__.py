"""Readers for the log, registry and message tables, streams of rotated files and
messages, and the text and message sinks."""
