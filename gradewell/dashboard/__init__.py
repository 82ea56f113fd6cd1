"""Dashboard tables and measures.

Unlike the reports, the dashboard uses the unfiltered reporting table: rows that failed validation
are included unless the caller filters them out, and values are not rounded.
"""
