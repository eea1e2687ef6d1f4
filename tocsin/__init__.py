"""tocsin: find toxic text in large comment corpora and measure classifiers, on Spark.

Every job is a DataFrame -> DataFrame function; only bounded results (class
counts, vocabularies, coefficients, thresholds) ever reach the Spark driver.
"""

__version__ = "0.1.0"
