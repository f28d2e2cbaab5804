"""Analyses beyond the five standard reports: trends, assortment, customers and their journeys."""
