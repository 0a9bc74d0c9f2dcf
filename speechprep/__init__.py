"""speechprep: speech-corpus preparation as Spark DataFrame jobs.

Corpus tables (recordings, speakers, utterances), feature matrices, frame
alignments, resource files, keyword hits, logs and model outputs are held as
DataFrames. Operators in :mod:`speechprep.operators` take and return
DataFrames; :mod:`speechprep.plans` wires them into named jobs that read a
folder of Parquet tables; :mod:`speechprep.streaming` keeps tables current as
rows arrive.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
