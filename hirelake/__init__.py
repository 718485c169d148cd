"""hirelake: hiring analytics on Apache Spark.

Cleans raw candidate and job records into typed silver tables, scores
candidates into a gold summary, answers hiring questions, masks and
profiles the data, trains and serves hire/no-hire classifiers with
Spark ML, searches resumes, and monitors logged predictions for drift.
Every job is a DataFrame, SQL or Structured Streaming plan.
"""

__version__ = "0.1.0"
