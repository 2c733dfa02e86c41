"""DataFrame -> DataFrame building blocks over survey rows.

Operators take the raw survey columns (``Timestamp``, ``Gender`` ...) unless they say
otherwise, never collect data to the driver, and aggregate before any window or join so that a
hot group (one country may hold a large share of the rows) is reduced map-side first.
"""
