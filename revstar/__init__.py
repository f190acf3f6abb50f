"""Review analytics on Spark.

Loads landed review files once per content version, models them into a star
schema of reviews, products and reviewers, builds product and reviewer marts,
refreshes them incrementally, checks data quality and keeps a run log.

Every step is a function from DataFrames to DataFrames; I/O happens only in
``revstar.sources`` and in the jobs of ``revstar.plans.jobs``.
"""

MODELLED_CATEGORIES = ("subscription_boxes", "gift_cards", "digital_music")
