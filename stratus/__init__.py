"""stratus: Spark jobs for a weather-observation service.

Landed API replies are validated, flattened and loaded into a star schema of
cities, conditions and observations; period analyses, dashboard datasets,
live conditions, archives and exports run as DataFrame plans over it, in
batch or as Structured Streaming queries.  See the README for the layout.
"""
