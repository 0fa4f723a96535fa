"""Readers for stored tables, the comment topic and the paged comment service."""
