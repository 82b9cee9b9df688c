"""The domain jobs: publications, molecules, assays, targets and activities.

Each job is a function of input DataFrames; each query function takes
``(spark, root)`` where ``root`` is the folder holding the input tables.
"""
