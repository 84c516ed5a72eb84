"""Skew-safe DataFrame operators shared by all domains, designed to avoid sending a hot key to a single task."""
