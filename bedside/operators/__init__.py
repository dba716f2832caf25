"""Whole-table operators: reshaping, scoring, cohorts and reading history."""
