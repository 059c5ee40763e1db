"""Readers for external sources: ticker lists, the data provider and storage notifications."""
