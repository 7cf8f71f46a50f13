"""General-purpose DataFrame operators that Spark lacks, designed to handle data skew.

A single host, source or account may produce a third of all rows. The operators therefore reduce
rows before shuffling and partition each key by time slice or salt. All results are exact unless
documented otherwise.
"""
