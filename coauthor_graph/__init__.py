"""Co-authorship analytics on Spark.

Turns paper metadata (a ``papers`` table or landed Atom feed pages) into an
author dictionary and a collaboration edge list, filters papers by title,
abstract, author and category, and answers how many co-authorship hops
separate two people, along which chain and through which papers, for one
pair or a whole table of pairs.

Every step is a DataFrame or Structured Streaming job: the graph, the search
state and the results stay distributed.
"""

from coauthor_graph.session import build_session, checkpoint_root, ensure_checkpoint_dir

__all__ = ["build_session", "checkpoint_root", "ensure_checkpoint_dir"]
