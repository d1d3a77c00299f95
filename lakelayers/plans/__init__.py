"""Runnable queries: each takes a Spark session and the folder holding the tables.

Modules group them by what they read: `directory` reports on the stored silver
table, `snapshots` on the landed raw lines, `versions` on brewery history,
`fetching` on the recorded API responses, `layers` runs the stored bronze, silver
and gold jobs, and `analytics` holds the geographic, text and model jobs.
"""
