"""Relational operators over papers, dictionaries and edge lists."""
