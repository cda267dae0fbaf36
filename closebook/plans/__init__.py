"""Named reports of the monthly review, each a function of (spark, folder)."""
