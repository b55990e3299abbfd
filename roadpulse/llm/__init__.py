"""Text corpus preprocessing for training: filtering, deduplication, tokenisation, packing and sharding.

Each operator has its own module and takes DataFrames; `queries` applies them to the tables in a directory.
Multi-pass operators materialise narrow intermediate tables in the session's `spark.checkpoint.dir`, where they
survive executor loss. The rest of the library does not depend on this package.
"""
