"""firescope: fire-risk analytics for station territories as Spark DataFrame jobs.

The package cleans incident, crime, hydrant, parcel, weather and census records,
relates them through spatial joins (point in polygon, grid cells, nearest
neighbour), and scores and tests risk per station territory and month.

Layout:
    sources    readers for the raw tables (declared schemas, text reports, GeoJSON)
    functions  column expressions (rounding, dates, projections, distances, text)
    operators  reusable DataFrame operators (spatial joins, geometry, statistics)
    plans      the jobs that compose them, one function per report table
    streaming  the incremental incident ingest
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
