"""Readers for the tables and folders the jobs work on."""
