"""Spark jobs for loading, cleaning and analysing crowd-sourced map extracts.

Extracts arrive as element tables (nodes, ways, relations) read from XML with
an all-text schema, plus one row of metadata per extract file.  The package
turns them into the five typed map tables (nodes, nodes_tags, ways, ways_tags,
ways_nodes), merges snapshots into current tables, and answers contributor and
tag questions with DataFrame operations that Catalyst plans and Spark
distributes.

Modules:

- ``functions``: column expressions (text parsing, tag-key cleaning).
- ``sources``: reading extract tables, XML, CSV; writing XML and CSV.
- ``operators``: DataFrame-to-DataFrame building blocks and analyses.
- ``plans``: multi-step jobs that write tables (loads, refreshes, merges).
- ``streaming``: Structured Streaming loads and running counts.
- ``jobs``: one function per named query, taking a session and a folder.
"""

__version__ = "0.1.0"
