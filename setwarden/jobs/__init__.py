"""Job entry points. Each takes `(spark, source)`, reads the source and returns its main result.

Jobs that write also take `output`, the root directory of a store (see `setwarden.sources.store`).
If it is omitted, they write to a new directory in the cluster's shared storage.
"""
