"""Feeds, extracts and prepared tables for downstream tools."""
