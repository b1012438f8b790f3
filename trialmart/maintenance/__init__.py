"""Table maintenance: merges, deletions, site deduplication and integrity audits."""
