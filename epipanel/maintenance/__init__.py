"""Table maintenance: revisions, version history and monthly backfills."""
