"""talkshelf: Spark jobs for a catalogue of talks and their videos.

The package assembles nested talk and speaker documents from flat inputs,
enriches them with statistics from a video platform, recommends what to watch
next, searches the catalogue and audits data quality. Everything is a function
from DataFrames to a lazy DataFrame, so Catalyst plans the whole job.

Layout:
    sources    reading raw inputs with declared schemas, writing documents
    functions  column expressions shared by many jobs (count parsing, name splitting)
    operators  generic DataFrame operators (nesting, pair scoring, substring join, graphs, sketches)
    plans      the catalogue's jobs, written over the operators
    streaming  incremental versions of some jobs on Structured Streaming
    jobs       the same jobs bound to a folder of input tables
"""

__version__ = "0.1.0"
