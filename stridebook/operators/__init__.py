"""DataFrame transformations shared across jobs.

Any input may be heavily skewed towards one athlete, app or activity. Windows partitioned only by
athlete are therefore used only after aggregating to a calendar grain such as days, and
order-dependent operations on raw rows are partitioned into blocks.
"""
