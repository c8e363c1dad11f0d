"""Aggregate tables for the dashboards.

Unless documented otherwise, a report expects one row per post with whichever of ``Sentimiento``,
``Polaridad``, ``topic`` and the location columns it needs. These are null where a post lacks them.
Window functions run only on aggregated data, with one row per company and day, month or category.
"""
