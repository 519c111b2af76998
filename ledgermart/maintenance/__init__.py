"""Table maintenance: merges, refreshes, backfills, erasures, samples and exports."""
