"""Spark jobs for curating a catalog of sample metadata.

Records describe subjects, biospecimens, assay materials and the molecular
data derived from them.  The package extracts and cleans records, prunes
junk columns, audits records for contradictions and against a controlled
vocabulary, validates uploads, checks and allocates identifiers, copies
annotations between records and catalogs, checks and copies data objects.
"""

__version__ = "0.1.0"
