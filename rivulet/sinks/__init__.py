"""Sinks: table appends and merges, bulk text export, log-shaped output, console."""

__all__ = [
]
