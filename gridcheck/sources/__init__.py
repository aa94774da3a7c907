"""Readers of landed inputs: meter text files, forecast payloads, statistics
responses and topology tables."""
