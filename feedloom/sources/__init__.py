"""Readers: JSON Lines, whole-file JSON, delimited text, ORC and daily feed folders."""
