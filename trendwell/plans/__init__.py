"""Whole jobs built from the operators: leaderboards, audits, state maintenance."""
