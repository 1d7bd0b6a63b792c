"""Reference SQL of the queries whose result plain SQL can state, by query name.

Each statement lives beside the code it describes; this module only
collects them. They are written for DuckDB over the input tables registered
as views under their names, and the tests compare each job with its SQL.
"""

from coauthor_graph.operators import build, lookup, people, search, stats, validate
from coauthor_graph.sources import storage

ORACLE_SQL: dict[str, str] = {
    "paper_ids": build.PAPER_IDS_SQL,
    "authorships": build.AUTHORSHIPS_SQL,
    "dedup_papers": build.DEDUP_PAPERS_SQL,
    "author_dictionary": build.AUTHOR_DICTIONARY_SQL,
    "author_dictionary_normalized": stats.AUTHOR_DICTIONARY_NORMALIZED_SQL,
    "encode_authors": build.ENCODE_AUTHORS_SQL,
    "collab_edges": build.COLLAB_EDGES_SQL,
    "extend_authors": build.EXTEND_AUTHORS_SQL,
    "append_collabs": build.APPEND_COLLABS_SQL,
    "adjacency": build.ADJACENCY_SQL,
    "harvest_limit": search.HARVEST_LIMIT_SQL,
    "graph_read": storage.GRAPH_READ_SQL,
    "graph_counts": stats.GRAPH_COUNTS_SQL,
    "graph_validate": validate.GRAPH_VALIDATE_SQL,
    "author_by_name": lookup.AUTHOR_BY_NAME_SQL,
    "author_by_id": lookup.AUTHOR_BY_ID_SQL,
    "authors_below_id": lookup.AUTHORS_BELOW_ID_SQL,
    "blank_authors": lookup.BLANK_AUTHORS_SQL,
    "out_neighbors": lookup.OUT_NEIGHBORS_SQL,
    "in_neighbors": lookup.IN_NEIGHBORS_SQL,
    "incident_collabs": lookup.INCIDENT_COLLABS_SQL,
    "joint_papers": lookup.JOINT_PAPERS_SQL,
    "named_collabs": lookup.NAMED_COLLABS_SQL,
    "coauthors": lookup.COAUTHORS_SQL,
    "author_degrees": stats.AUTHOR_DEGREES_SQL,
    "pair_paper_counts": stats.PAIR_PAPER_COUNTS_SQL,
    "top_authors": stats.TOP_AUTHORS_SQL,
    "search_six_categories": search.SEARCH_SIX_CATEGORIES_SQL,
    "search_count": search.SEARCH_COUNT_SQL,
    "search_page": search.SEARCH_PAGE_SQL,
    "search_listing": search.SEARCH_LISTING_SQL,
    "papers_validate": validate.PAPERS_VALIDATE_SQL,
    "name_variants": stats.NAME_VARIANTS_SQL,
    "paper_listing": search.PAPER_LISTING_SQL,
    "search_title_word": search.SEARCH_TITLE_WORD_SQL,
    "search_author": search.SEARCH_AUTHOR_SQL,
    "search_category": search.SEARCH_CATEGORY_SQL,
    "search_all_fields": search.SEARCH_ALL_FIELDS_SQL,
    "search_title_phrase": search.SEARCH_TITLE_PHRASE_SQL,
    "search_author_phrase": search.SEARCH_AUTHOR_PHRASE_SQL,
    "search_and": search.SEARCH_AND_SQL,
    "search_andnot": search.SEARCH_ANDNOT_SQL,
    "search_or": search.SEARCH_OR_SQL,
    "graph_reconcile": validate.GRAPH_RECONCILE_SQL,
    "category_gain": stats.CATEGORY_GAIN_SQL,
    "merge_spellings": people.MERGE_SPELLINGS_SQL,
}
