"""Learned and approximate alternatives to the rule-based logic. All outputs are deterministic."""
