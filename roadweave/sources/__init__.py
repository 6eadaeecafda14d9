"""Readers and writers: input tables, stage tables and GeoJSON layers."""
