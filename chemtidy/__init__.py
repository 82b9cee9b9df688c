"""chemtidy: Spark jobs that curate bioactivity exports.

The library cleans and reconciles delimited exports of a bioactivity database
(publications, molecules, assays, protein targets and activity measurements)
into typed, curated tables. Every operator is a DataFrame -> DataFrame
transformation built from Spark's own expressions, so Catalyst can prune,
push down and fuse the whole job.

Layout:
    sources    scans and sinks (Parquet tables, CSV, snapshots, landed pages)
    functions  column expressions (text, identifiers, pipe lists, JSON, labels)
               and their Spark SQL text forms for wide rule stages (sqlexpr)
    operators  generic table operators (schema, rollup, dedupe, joins, quality,
               consensus, voting, ordering)
    plans      the five domain jobs and their single-purpose queries
    streaming  incremental versions of the activity jobs

``python -m chemtidy --list`` lists the jobs; ``python -m chemtidy JOB ROOT OUT``
runs one and writes its result.
"""

__version__ = "0.1.0"
