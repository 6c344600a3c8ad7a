"""Readers for landed data and writers for tables and exports. Paths are standard Hadoop URIs."""
