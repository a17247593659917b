"""clinlake: a Spark-native lakehouse for HL7 FHIR R4 clinical records.

Paged search results are landed as raw pages, flattened into typed Bronze rows
with lineage, cleaned and deduplicated into type 2 Silver history, and
published as a star schema with reporting views and audit queries.  Every
step is a DataFrame transformation, so Catalyst plans and Spark executes the
work across the cluster.
"""

__version__ = "0.1.0"
