"""Spark-native data-quality and platform-readiness scorecards.

The package turns raw JSON evidence about datasets (monitors, alerts, catalog
assets) into per-dataset quality scores rolled up per domain, evaluates a
weighted maturity checklist for every environment at once, and derives release
gate decisions and audit history. Every job is a composition of DataFrame
transformations planned by Catalyst; I/O lives at the edges.
"""

DEFAULT_AS_OF = "2026-12-31T00:00:00Z"
