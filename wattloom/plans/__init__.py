"""Jobs that span several steps or tables: model builds, daily runs, merges, backfills and ad hoc SQL."""
