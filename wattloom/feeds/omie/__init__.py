"""Files from OMIE, the Iberian market operator: bids, bid curves, unit schedules, prices and totals."""
