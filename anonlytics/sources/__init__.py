"""Readers and writers: person tables, landed JSON files and the persons REST API."""
