"""Continuous, exactly-once cleaning of landed invoice files and the tables
kept up to date from it."""
