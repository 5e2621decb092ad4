"""shelfwise: book-rating ingestion, ALS recommendations and account tables on Spark.

The package is organised by role:

* ``sources``   readers and writers of the raw dumps, the rating log, CSV/SQL
                exports, JDBC tables and the stored factor model;
* ``functions`` column expressions shared by several operators (name keys,
                SQL literal parsing, number formatting, vector dot products);
* ``operators`` DataFrame-in, DataFrame-out building blocks (catalog, ratings,
                accounts, submissions, recommendations, ranking, sampling, model);
* ``plans``     the jobs that read the service's tables and run one task end to end;
* ``streaming`` Structured Streaming versions of the registration, score-ingest
                and recommendation-refresh jobs.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
