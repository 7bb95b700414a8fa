"""Launch-cohort analytics for ad performance reports, built on Spark DataFrames.

The package turns landed daily ad reports into a keyed daily fact table, follows each ad
through the four weeks after its first paid day, and produces ad-week facts, cohort grids,
dashboards, exports and data-quality audits. Every step is a DataFrame transformation over
whole tables; input and output locations are always passed in by the caller.
"""

__all__ = ["schemas", "settings"]
