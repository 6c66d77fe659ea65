"""Buyer, product and market basket analytics built on order lines."""
