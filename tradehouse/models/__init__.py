"""Predictive models trained on order lines."""
