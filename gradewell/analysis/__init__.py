"""KPIs, comparisons and trends.

These functions expect pre-filtered input, usually from `sources.tables.read_valid`, and do not check
`data_valid` themselves. Means and percentages are rounded to two decimals unless documented otherwise.
"""
