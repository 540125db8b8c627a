"""Tables maintained incrementally from change feeds.

A batch writes only the rows it changes. Applying a batch is idempotent, and the result does not
depend on the order of the deliveries or on how they are split into batches.
"""
