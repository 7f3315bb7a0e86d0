"""Trained models and iterative alternatives to the rule-based operators."""
