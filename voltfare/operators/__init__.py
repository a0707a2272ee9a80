"""DataFrame-to-DataFrame transformations.

A *zone* is keyed by ``grid`` and a *zone-hour* by ``grid`` and ``hour_start``. The number of zones and the
number of readings per zone are unbounded, but the hours per zone are bounded by the date range. Operators
therefore aggregate readings to zone-hours first, and partition windows by zone, never by hour.

Where an operator takes ``scope``, it lists the columns that identify independent networks, such as a
district id. Each network is processed in isolation. The default, no columns, means a single network.
"""
