"""roadmart: a road-collision data mart built as Spark DataFrame jobs.

Raw collision deliveries, hourly weather, station lists, city events and the
city's road and neighbourhood layers are cleaned, matched by time and place,
loaded into a validated star schema and queried with rollup, grouping-set and
top-k reports. A distributed self-organising map flags unusual collisions.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
