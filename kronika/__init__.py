"""kronika: Spark jobs for a news-article corpus and its side exercises.

The package turns stored web pages and scraped JSON lines into a clean article
table, computes corpus statistics, word and letter frequencies, topic
timelines and dashboard series, answers rating, spending, weather and graph
questions, monitors live feeds with Structured Streaming, and trains MLlib
models for flight delays and house prices.

Every operator is a function from DataFrames to a DataFrame; whole jobs live in
``kronika.plans`` and take ``(spark, tables_dir)``; ``python -m kronika`` runs
any of them from a shell.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
