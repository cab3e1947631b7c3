"""DataFrame-to-DataFrame transformations. They take no paths and write no outputs.

Most are lazy. Those that need to measure or reuse an intermediate result compute it eagerly and
materialise it in the cluster's shared directory (see :mod:`tillwatch.workspace`).
"""
