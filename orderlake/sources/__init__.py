"""Readers and writers for the landing data and the raw, cleaned and mart layers."""
