"""leadlens: CRM lead-conversion analytics as Spark DataFrame jobs.

The package turns raw lead and booking export rows into a typed, merged
leads table and runs conversion, revenue, timing, data-quality, scoring,
evaluation and segmentation analyses over it.  Every operator is a function
``f(df, ..., parameters) -> DataFrame`` built from Spark SQL expressions, so
Catalyst plans the whole job and nothing passes through the Spark driver.
"""

__version__ = "0.1.0"
