"""DataFrame-to-DataFrame transformations.

Most are lazy. Those that reuse an intermediate result, or need to know its size,
materialize it eagerly in the scratch folder.
"""
