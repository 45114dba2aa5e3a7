"""Rollups of the event log, and the engagement, revenue and funnel metrics built on them.

Monetary amounts are kept as exact decimals so that rollups can be re-aggregated without floating-point error.
"""
