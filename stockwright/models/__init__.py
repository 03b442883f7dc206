"""Predictive models, each trained on data before a cutoff date and applied to the period after it."""
