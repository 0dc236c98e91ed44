"""Utilities for reading inputs with explicit schemas and persisting tables to shared storage."""
