"""Network-flow analytics on Spark.

Cleans and profiles labelled flow records, trains a random-forest attack
classifier on their categorical fields, and scores flows in batch or as a
stream of JSON messages. Every step is a DataFrame transformation, an MLlib
stage or a Structured Streaming query, so no table has to fit on one machine.
"""

__version__ = "0.1.0"
