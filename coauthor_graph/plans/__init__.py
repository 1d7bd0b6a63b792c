"""Multi-step jobs: graph builds, harvest reports and graph traversal."""
