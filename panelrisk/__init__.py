"""Relate county air quality to changes in mortality, on Spark.

``plans`` and ``streaming`` contain end-to-end jobs. They are composed from the DataFrame
transformations in ``operators``, the column expressions in ``functions`` and the readers and
writers in ``sources``.
"""

__version__ = "0.1.0"
