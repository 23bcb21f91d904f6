"""entityloom: a Spark-native catalog synchronisation engine.

Raw, semi-structured records landed from source systems are mapped to typed
entities with Spark SQL expressions, reconciled against the catalog table
(create, update, stale delete, stubs, cascades) and kept current from
webhook streams. Every operator is a function from DataFrames to DataFrames.
"""

__version__ = "0.1.0"
