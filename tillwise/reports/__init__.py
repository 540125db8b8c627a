"""Reports on segments, spend and channels.

Purchases are aggregated per buyer before any join to a customer table, which avoids join skew from
high-volume accounts. ``scored`` is any DataFrame of scored buyers, under either scoring rule.
"""
