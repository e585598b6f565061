"""Knowledge-graph tables from encyclopedia dumps, built as Spark jobs.

A page link dump is ranked with delta PageRank; an entity dump is cleaned to
chosen languages and split into properties, item-to-item relationships and
items joined to their weighted pages. Outputs are JSON-lines folders and
keyless topic messages. See the README for the jobs and how to run them.
"""
