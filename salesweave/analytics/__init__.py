"""Reports on curated sales.

Rows are aggregated before window functions are applied, so a window partition is bounded by the number of weeks in
one series. Totals across brands, products or retailers are unbounded, so they are aggregated and joined back instead.
"""
