"""DataFrame-to-DataFrame transformations.

Functions that take ``monthly`` expect one row per period and organisation code, which loading
guarantees. The row count per organisation is therefore bounded by the number of periods, so it is
safe to partition by organisation. Row counts per period, region, name or file are unbounded, so
those keys are always aggregated or salted to avoid skew.
"""
