"""Reusable table-level operators built from DataFrame primitives."""
