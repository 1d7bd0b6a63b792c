"""Column-level rules shared by every job: paper ids, search text, name keys."""

from coauthor_graph.functions.text import (
    name_key,
    paper_id,
    search_norm,
    search_term,
    text_matches,
)

__all__ = ["name_key", "paper_id", "search_norm", "search_term", "text_matches"]
