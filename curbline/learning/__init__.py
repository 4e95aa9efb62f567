"""Predictive models, trained on data before a cutoff and evaluated on data from it onwards."""
