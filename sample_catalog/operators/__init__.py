"""DataFrame-to-DataFrame operators of the catalog.

columns      affixes, dictionary projections, column profiles and junk-column pruning
extract      the cleaned record extract and access-group filters
consistency  entity-level conflict audits and id-hierarchy checks
vocabulary   used values against the controlled vocabulary, release diffs, top values
identifiers  free-id checks, malformed keys and gap-free id allocation
updates      upserts, upload diffs, copy-pair checks, annotation copies, copy chains
upload       upload validation: known and unknown columns, problem report
objects      current object catalog, object reports and copy manifests
copying      copying planned objects on executors
profiling    fill rates, distinct-count sketches, form completeness, submission trends
linkage      connected entities through shared ids
imputation   suggested values for empty categorical fields
joins        size-checked broadcasts and key-set semi joins
partitioning spreading narrow inputs before large row expansions
"""
