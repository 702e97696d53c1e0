"""Operators for projects, folders, templates, profiles and access control."""
